-- Contract volume and discount per customer type beside feedback and bug counts.
WITH lines AS (
    SELECT CASE
            WHEN contains(lower(coalesce(kunde, 'Unbekannt')), 'bistum') OR contains(lower(coalesce(kunde, 'Unbekannt')), 'diözese') OR contains(lower(coalesce(kunde, 'Unbekannt')), 'pfarrei') THEN 'Bistum / Kirche'
            WHEN contains(lower(coalesce(kunde, 'Unbekannt')), 'zweckverband') OR contains(lower(coalesce(kunde, 'Unbekannt')), 'wasserverband') OR contains(lower(coalesce(kunde, 'Unbekannt')), 'zwa') THEN 'Zweckverband'
            WHEN contains(lower(coalesce(kunde, 'Unbekannt')), 'gmbh') OR contains(lower(coalesce(kunde, 'Unbekannt')), ' ag ') OR contains(lower(coalesce(kunde, 'Unbekannt')), '& co') THEN 'Privatwirtschaft (Firma)'
            WHEN contains(lower(coalesce(kunde, 'Unbekannt')), 'verwaltungsgemeinschaft') OR contains(lower(coalesce(kunde, 'Unbekannt')), 'vg ') THEN 'Verwaltungsgemeinschaft (VG)'
            WHEN contains(lower(coalesce(kunde, 'Unbekannt')), 'landratsamt') OR contains(lower(coalesce(kunde, 'Unbekannt')), 'landkreis') THEN 'Landkreis (LRA)'
            WHEN contains(lower(coalesce(kunde, 'Unbekannt')), 'stadt') THEN 'Stadt'
            WHEN contains(lower(coalesce(kunde, 'Unbekannt')), 'markt ') OR contains(lower(coalesce(kunde, 'Unbekannt')), 'marktgemeinde') THEN 'Marktgemeinde'
            WHEN contains(lower(coalesce(kunde, 'Unbekannt')), 'gemeinde') THEN 'Gemeinde'
            ELSE 'Behörde/Orga (ohne Kürzel)'
        END AS customer_type, CASE WHEN regexp_full_match(replace(gesamt, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(replace(gesamt, ',', '.') AS DECIMAL(30,10)) ELSE CAST(0 AS DECIMAL(30,10)) END AS revenue,
        CASE WHEN regexp_full_match(replace(prozent, ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(replace(prozent, ',', '.') AS DECIMAL(30,10)) ELSE CAST(0 AS DECIMAL(30,10)) END AS d_raw
    FROM contract_lines WHERE artikelgruppe IS NOT NULL
),
contract AS (
    SELECT customer_type, CAST(round_even(sum(revenue), 2) AS DOUBLE) AS net_volume,
        CAST(round_even((CAST(CAST(sum(CASE WHEN d_raw <= 1 THEN d_raw * 100 ELSE d_raw END) * 1000000000000 AS HUGEINT) // count(*) AS DECIMAL(38,0)) * 0.000000000001), 2) AS DOUBLE) AS avg_discount_pct,
        CAST(count(*) AS BIGINT) AS n_lines
    FROM lines GROUP BY customer_type
),
feedback AS (
    SELECT CASE
            WHEN contains(lower(coalesce(customer, 'Unbekannt')), 'bistum') OR contains(lower(coalesce(customer, 'Unbekannt')), 'diözese') OR contains(lower(coalesce(customer, 'Unbekannt')), 'pfarrei') THEN 'Bistum / Kirche'
            WHEN contains(lower(coalesce(customer, 'Unbekannt')), 'zweckverband') OR contains(lower(coalesce(customer, 'Unbekannt')), 'wasserverband') OR contains(lower(coalesce(customer, 'Unbekannt')), 'zwa') THEN 'Zweckverband'
            WHEN contains(lower(coalesce(customer, 'Unbekannt')), 'gmbh') OR contains(lower(coalesce(customer, 'Unbekannt')), ' ag ') OR contains(lower(coalesce(customer, 'Unbekannt')), '& co') THEN 'Privatwirtschaft (Firma)'
            WHEN contains(lower(coalesce(customer, 'Unbekannt')), 'verwaltungsgemeinschaft') OR contains(lower(coalesce(customer, 'Unbekannt')), 'vg ') THEN 'Verwaltungsgemeinschaft (VG)'
            WHEN contains(lower(coalesce(customer, 'Unbekannt')), 'landratsamt') OR contains(lower(coalesce(customer, 'Unbekannt')), 'landkreis') THEN 'Landkreis (LRA)'
            WHEN contains(lower(coalesce(customer, 'Unbekannt')), 'stadt') THEN 'Stadt'
            WHEN contains(lower(coalesce(customer, 'Unbekannt')), 'markt ') OR contains(lower(coalesce(customer, 'Unbekannt')), 'marktgemeinde') THEN 'Marktgemeinde'
            WHEN contains(lower(coalesce(customer, 'Unbekannt')), 'gemeinde') THEN 'Gemeinde'
            ELSE 'Behörde/Orga (ohne Kürzel)'
        END AS customer_type, CAST(count(*) AS BIGINT) AS n_feedback,
        CAST(count(*) FILTER (WHERE category = 'Bug/Performance') AS BIGINT) AS n_bug
    FROM backlog_items GROUP BY 1
)
SELECT coalesce(c.customer_type, f.customer_type) AS customer_type, c.net_volume, c.avg_discount_pct,
    coalesce(c.n_lines, 0) AS n_lines, coalesce(f.n_feedback, 0) AS n_feedback, coalesce(f.n_bug, 0) AS n_bug
FROM contract c FULL JOIN feedback f ON c.customer_type = f.customer_type
