-- Category and summary of each stored survey reply.
WITH r AS (SELECT reply_id, request_key, trim(reply, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS r FROM model_replies WHERE task = 'survey' AND reply IS NOT NULL)
SELECT reply_id, request_key, (r <> 'IRRELEVANT' AND contains(r, '|')) AS kept,
    CASE WHEN (r <> 'IRRELEVANT' AND contains(r, '|')) THEN trim(replace(split_part(r, '|', 1), 'KATEGORIE:', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS category,
    CASE WHEN (r <> 'IRRELEVANT' AND contains(r, '|')) THEN trim(replace(split_part(r, '|', 2), 'TEXT:', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) END AS text
FROM r
