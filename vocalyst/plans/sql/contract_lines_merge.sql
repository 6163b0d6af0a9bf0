-- One row per (source_file, source_row): the copy with the latest load time.
SELECT source_file, source_row, vertragsnr, kundennr, kunde, art_nr, artikelgruppe, gesamt, prozent, loaded_at
FROM contract_lines
QUALIFY row_number() OVER (PARTITION BY source_file, source_row ORDER BY loaded_at DESC) = 1
