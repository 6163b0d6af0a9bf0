-- Requests whose every call failed.
SELECT task, request_key, n_attempts, error AS last_error, replied_at AS last_attempt FROM (
    SELECT *, count(*) OVER w AS n_attempts, count(reply) OVER w AS n_ok,
        row_number() OVER (PARTITION BY task, request_key ORDER BY replied_at DESC, reply_id DESC) AS rn
    FROM model_replies WINDOW w AS (PARTITION BY task, request_key))
WHERE rn = 1 AND n_ok = 0
