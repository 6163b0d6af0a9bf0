-- Lines whose amount or discount cannot be read, or that lack an article group; one row per reason.
SELECT DISTINCT source_file, source_row, reason, value FROM (
    SELECT source_file, source_row, 'bad_amount' AS reason, gesamt AS value FROM contract_lines
    WHERE gesamt IS NOT NULL AND gesamt <> ''
      AND NOT regexp_full_match(replace(gesamt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    UNION ALL
    SELECT source_file, source_row, 'bad_discount', prozent FROM contract_lines
    WHERE prozent IS NOT NULL AND prozent <> ''
      AND NOT regexp_full_match(replace(prozent, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    UNION ALL
    SELECT source_file, source_row, 'no_article', CAST(NULL AS VARCHAR) FROM contract_lines WHERE artikelgruppe IS NULL
)
