-- Published ticket extracts per module and month (UTC) of their ticket file.
WITH keyed AS (
    SELECT module, CASE WHEN module = 'Hauptordner' THEN file_name ELSE module || '/' || file_name END AS path, text
    FROM ticket_extracts
),
dated AS (
    SELECT path, CAST(date_trunc('month', modified_at AT TIME ZONE 'UTC') AS DATE) AS month FROM ticket_files
)
SELECT module, month, CAST(count(*) AS BIGINT) AS n_extracts, CAST(count(text) AS BIGINT) AS n_with_text
FROM keyed LEFT JOIN dated USING (path)
GROUP BY module, month
