-- Published feedback per customer type and category.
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
        END AS customer_type, category,
    CAST(count(*) AS BIGINT) AS n_items, CAST(count(DISTINCT nullif(customer, '')) AS BIGINT) AS n_customers
FROM backlog_items GROUP BY 1, 2
