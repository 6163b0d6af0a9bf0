-- Hourly call volume, failures and distinct requests per task.
SELECT task, date_trunc('hour', replied_at AT TIME ZONE 'UTC') AS hour, CAST(count(*) AS BIGINT) AS n_calls,
    CAST(count(*) FILTER (WHERE reply IS NULL) AS BIGINT) AS n_failed,
    CAST(count(DISTINCT request_key) AS BIGINT) AS n_keys,
    count(*) FILTER (WHERE reply IS NULL) / count(*) AS failure_rate
FROM model_replies GROUP BY 1, 2
