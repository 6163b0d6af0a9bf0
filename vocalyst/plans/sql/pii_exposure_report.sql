-- Texts per export file with e-mail, phone-like or IBAN patterns before redaction.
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
flags AS (
    SELECT source_file, regexp_matches(text, '[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}.-]+@[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}.-]+\.[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Nl}\p{Pc}]+') AS e, regexp_matches(text, '(?:\+49|0)[1-9][0-9\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}/-]{7,}') AS p,
        regexp_matches(text, 'DE[\p{Nd}]{2}(?:[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?[\p{Nd}]{4}){4}[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]?[\p{Nd}]{2}') AS i
    FROM parsed
)
SELECT source_file, CAST(count(*) AS BIGINT) AS n_texts, CAST(count(*) FILTER (WHERE e) AS BIGINT) AS n_email,
    CAST(count(*) FILTER (WHERE p) AS BIGINT) AS n_phone, CAST(count(*) FILTER (WHERE i) AS BIGINT) AS n_iban,
    CAST(count(*) FILTER (WHERE e OR p OR i) AS BIGINT) AS n_any
FROM flags GROUP BY source_file
