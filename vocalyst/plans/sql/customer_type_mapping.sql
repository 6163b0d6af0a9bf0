-- Each distinct customer name (null as Unbekannt) with its type and line count.
WITH named AS (SELECT coalesce(kunde, 'Unbekannt') AS kunde FROM contract_lines)
SELECT kunde,
    CASE
        WHEN contains(lower(kunde), 'bistum') OR contains(lower(kunde), 'diözese') OR contains(lower(kunde), 'pfarrei') THEN 'Bistum / Kirche'
        WHEN contains(lower(kunde), 'zweckverband') OR contains(lower(kunde), 'wasserverband') OR contains(lower(kunde), 'zwa') THEN 'Zweckverband'
        WHEN contains(lower(kunde), 'gmbh') OR contains(lower(kunde), ' ag ') OR contains(lower(kunde), '& co') THEN 'Privatwirtschaft (Firma)'
        WHEN contains(lower(kunde), 'verwaltungsgemeinschaft') OR contains(lower(kunde), 'vg ') THEN 'Verwaltungsgemeinschaft (VG)'
        WHEN contains(lower(kunde), 'landratsamt') OR contains(lower(kunde), 'landkreis') THEN 'Landkreis (LRA)'
        WHEN contains(lower(kunde), 'stadt') THEN 'Stadt'
        WHEN contains(lower(kunde), 'markt ') OR contains(lower(kunde), 'marktgemeinde') THEN 'Marktgemeinde'
        WHEN contains(lower(kunde), 'gemeinde') THEN 'Gemeinde'
        ELSE 'Behörde/Orga (ohne Kürzel)'
    END AS customer_type,
    CAST(count(*) AS BIGINT) AS n_lines
FROM named GROUP BY kunde
