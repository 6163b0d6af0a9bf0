-- Question text followed by its ranked hits as numbered citations.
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
SELECT h.query_id, any_value(q.text) || chr(10) || chr(10) || chr(10) || 'VERFÜGBARER KONTEXT (Auszüge aus den Daten):' || chr(10)
    || string_agg('[Fundstelle ' || CAST(h.rank AS VARCHAR) || ' - Zeile ' || CAST(h.row_id AS VARCHAR) || ']: ' || v.content || chr(10), '' ORDER BY h.rank) AS prompt,
    CAST(count(*) AS BIGINT) AS n_hits
FROM hits h JOIN chat_questions q USING (query_id) JOIN feedback_vectors v USING (row_id)
GROUP BY h.query_id
