-- Customer and free text by position per distinct survey line.
WITH parsed AS (
    SELECT source_file, line_no, form, received_at,
        coalesce(trim(fields[ci], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') AS customer, trim(fields[ti], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS text,
        CASE form WHEN 'A' THEN 'Kundenumfrage (A)' ELSE 'NPS Umfrage (B)' END AS source
    FROM (
        SELECT *, CASE form WHEN 'A' THEN 1 ELSE 2 END AS ci, CASE form WHEN 'A' THEN 4 ELSE 17 END AS ti
        FROM (SELECT DISTINCT ON (source_file, line_no) * FROM survey_rows WHERE line_no >= 2)
    )
    WHERE len(fields) >= ti
)
SELECT source_file, line_no, form, customer, text, source FROM parsed
