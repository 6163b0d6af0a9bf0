-- The survey backlog under cleaned warehouse headers.
WITH parsed AS (
    SELECT source_file, line_no, form, received_at,
        coalesce(trim(fields[ci], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') AS customer, trim(fields[ti], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text,
        CASE form WHEN 'A' THEN 'Kundenumfrage (A)' ELSE 'NPS Umfrage (B)' END AS source
    FROM (
        SELECT *, CASE form WHEN 'A' THEN 1 ELSE 2 END AS ci, CASE form WHEN 'A' THEN 4 ELSE 17 END AS ti
        FROM (SELECT DISTINCT ON (source_file, line_no) * FROM survey_rows WHERE line_no >= 2)
    )
    WHERE len(fields) >= ti
),
model_input AS (
    SELECT source_file, line_no, source_file || ':' || CAST(line_no AS VARCHAR) AS request_key, customer,
        regexp_replace(regexp_replace(regexp_replace(text, '[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}.-]+@[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}.-]+\.[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}]+', '[EMAIL ENTFERNT]', 'g'),
            '(?:\+49|0)[1-9][0-9\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}/-]{7,}', '[TELEFON ENTFERNT]', 'g'), 'DE[\p{Nd}]{2}(?:[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?[\p{Nd}]{4}){4}[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?[\p{Nd}]{2}', '[IBAN ENTFERNT]', 'g') AS text,
        source, form, received_at
    FROM parsed
    WHERE length(text) >= 5 AND lower(text) NOT IN ('nein', 'keine', '-', 'alles gut', 'nichts', 'passt')
),
latest AS (
    SELECT task, request_key, reply_id, reply, replied_at, n_calls FROM (
        SELECT *, count(*) OVER (PARTITION BY task, request_key) AS n_calls,
            row_number() OVER (PARTITION BY task, request_key
                               ORDER BY (reply IS NOT NULL) DESC, replied_at DESC, reply_id DESC) AS rn
        FROM model_replies)
    WHERE rn = 1 AND reply IS NOT NULL
),
backlog AS (
    SELECT source_file, line_no, customer, trim(replace(split_part(r, '|', 1), 'KATEGORIE:', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS category, trim(replace(split_part(r, '|', 2), 'TEXT:', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text, source
    FROM (SELECT m.source_file, m.line_no, m.customer, m.source, trim(l.reply, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS r
          FROM model_input m JOIN latest l ON l.task = 'survey' AND l.request_key = m.request_key)
    WHERE (r <> 'IRRELEVANT' AND contains(r, '|'))
)
SELECT customer AS Kunde, category AS Kategorie, text AS Original_Wortlaut_Freitext, source AS Quelle FROM backlog
