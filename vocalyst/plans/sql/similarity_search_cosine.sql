-- Top-12 by cosine similarity.
WITH pairs AS (
    SELECT q.query_id, v.row_id, round_even(list_sum(list_transform(list_zip(q.embedding, v.embedding), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE)))
        / (sqrt(list_sum(list_transform(q.embedding, lambda x: CAST(x AS DOUBLE) ** 2)))
           * sqrt(list_sum(list_transform(v.embedding, lambda x: CAST(x AS DOUBLE) ** 2)))), 6) AS relevance
    FROM chat_questions q, feedback_vectors v
),
hits AS (
    SELECT query_id, row_id,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY relevance DESC, row_id) AS BIGINT) AS rank, relevance
    FROM pairs WHERE relevance >= 0.42 AND NOT isnan(relevance)
    QUALIFY rank <= 12
)
SELECT * FROM hits
