-- One cleaned row per contract line: customer type, parsed revenue and discount percent.
WITH typed AS (
    SELECT c.*,
        CASE
            WHEN contains(n, 'bistum') OR contains(n, 'diözese') OR contains(n, 'pfarrei') THEN 'Bistum / Kirche'
            WHEN contains(n, 'zweckverband') OR contains(n, 'wasserverband') OR contains(n, 'zwa') THEN 'Zweckverband'
            WHEN contains(n, 'gmbh') OR contains(n, ' ag ') OR contains(n, '& co') THEN 'Privatwirtschaft (Firma)'
            WHEN contains(n, 'verwaltungsgemeinschaft') OR contains(n, 'vg ') THEN 'Verwaltungsgemeinschaft (VG)'
            WHEN contains(n, 'landratsamt') OR contains(n, 'landkreis') THEN 'Landkreis (LRA)'
            WHEN contains(n, 'stadt') THEN 'Stadt'
            WHEN contains(n, 'markt ') OR contains(n, 'marktgemeinde') THEN 'Marktgemeinde'
            WHEN contains(n, 'gemeinde') THEN 'Gemeinde'
            ELSE 'Behörde/Orga (ohne Kürzel)'
        END AS customer_type,
        CASE WHEN regexp_full_match(replace(gesamt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(replace(gesamt, ',', '.') AS DECIMAL(30,10)) ELSE CAST(0 AS DECIMAL(30,10)) END AS revenue,
        CASE WHEN regexp_full_match(replace(prozent, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(replace(prozent, ',', '.') AS DECIMAL(30,10)) ELSE CAST(0 AS DECIMAL(30,10)) END AS d_raw
    FROM (SELECT *, lower(coalesce(kunde, 'Unbekannt')) AS n FROM contract_lines) c
),
lines AS (
    SELECT *, CASE WHEN d_raw <= 1 THEN d_raw * 100 ELSE d_raw END AS discount_pct, artikelgruppe AS article
    FROM typed
)
SELECT source_file, source_row, vertragsnr, kundennr, customer_type, art_nr, artikelgruppe AS article,
    CAST(revenue AS DOUBLE) AS revenue, CAST(discount_pct AS DOUBLE) AS discount_pct, loaded_at
FROM lines
