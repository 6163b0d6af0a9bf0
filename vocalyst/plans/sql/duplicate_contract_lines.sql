-- Workbook rows loaded more than once.
SELECT source_file, source_row, CAST(count(*) AS BIGINT) AS n_copies, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM contract_lines GROUP BY source_file, source_row HAVING count(*) >= 2
