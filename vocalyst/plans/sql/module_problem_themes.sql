-- Per module, its three most mentioned extract themes (first two words).
WITH themed AS (
    SELECT module, regexp_extract(text, '^(\S+\s+\S+)', 1) AS theme FROM ticket_extracts WHERE text IS NOT NULL
)
SELECT module, theme, CAST(count(*) AS BIGINT) AS mentions,
    CAST(row_number() OVER (PARTITION BY module ORDER BY count(*) DESC, theme) AS BIGINT) AS rank
FROM themed WHERE theme <> '' GROUP BY module, theme
QUALIFY rank <= 3
