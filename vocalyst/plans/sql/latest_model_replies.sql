-- The latest successful call per request.
WITH latest AS (
    SELECT task, request_key, reply_id, reply, replied_at, n_calls FROM (
        SELECT *, count(*) OVER (PARTITION BY task, request_key) AS n_calls,
            row_number() OVER (PARTITION BY task, request_key
                               ORDER BY (reply IS NOT NULL) DESC, replied_at DESC, reply_id DESC) AS rn
        FROM model_replies)
    WHERE rn = 1 AND reply IS NOT NULL
)
SELECT * FROM latest
