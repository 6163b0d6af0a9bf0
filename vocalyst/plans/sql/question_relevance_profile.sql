-- Per question: documents clearing 0.42 and the best document.
WITH pairs AS (
    SELECT q.query_id, v.row_id, round_even(1 - list_sum(list_transform(list_zip(q.embedding, v.embedding),
        lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ** 2)) / sqrt(2), 6) AS relevance
    FROM chat_questions q, feedback_vectors v
),
hits AS (
    SELECT query_id, row_id,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY relevance DESC, row_id) AS BIGINT) AS rank, relevance
    FROM pairs WHERE relevance >= 0.42 AND NOT isnan(relevance)
    QUALIFY rank <= 12
)
SELECT query_id, CAST(count(*) FILTER (WHERE relevance >= 0.42) AS BIGINT) AS n_hits,
    max(relevance) AS best_relevance,
    min(row_id) FILTER (WHERE relevance = best) AS best_row_id
FROM (SELECT *, max(relevance) OVER (PARTITION BY query_id) AS best FROM pairs)
GROUP BY query_id
