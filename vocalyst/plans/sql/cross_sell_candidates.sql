-- Segments at or above the median position count and below the median volume.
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
),
segments AS (
    SELECT customer_type, article, sum(revenue) AS v, (CAST(CAST(sum(discount_pct) * 1000000000000 AS HUGEINT) // count(*) AS DECIMAL(38,0)) * 0.000000000001) AS d, count(vertragsnr) AS n_positions
    FROM lines WHERE article IS NOT NULL GROUP BY customer_type, article
),
scored AS (
    SELECT customer_type, article,
        CAST(round_even(v, 2) AS DOUBLE) AS net_volume,
        CAST(round_even(d, 2) AS DOUBLE) AS avg_discount_pct,
        CAST(n_positions AS BIGINT) AS n_positions,
        round_even(CAST(v AS DOUBLE) / (SELECT CASE WHEN max(CAST(v AS DOUBLE)) > 0 THEN max(CAST(v AS DOUBLE)) ELSE 1 END FROM segments) * 40
            + CAST(n_positions AS DOUBLE) / (SELECT CASE WHEN max(n_positions) > 0 THEN max(n_positions) ELSE 1 END FROM segments) * 40
            + (100 - CAST(d AS DOUBLE)) / 100 * 20, 0) AS icp_score,
        round_even(v, 2) AS net_volume_dec
    FROM segments
),
med AS (SELECT median(CAST(n_positions AS DOUBLE)) AS mp, median(net_volume) AS mv FROM scored)
SELECT customer_type, article, net_volume, n_positions, icp_score, mp AS median_positions, mv AS median_volume
FROM scored, med WHERE n_positions >= mp AND net_volume < mv
