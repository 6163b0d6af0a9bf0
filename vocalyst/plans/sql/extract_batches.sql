-- Non-null extract texts in row order, in batches of 50.
WITH numbered AS (
    SELECT text, row_number() OVER (ORDER BY row_no) - 1 AS i FROM ticket_extracts WHERE text IS NOT NULL
)
SELECT CAST(floor(i / 50) * 50 + 1 AS BIGINT) AS batch_start, CAST(count(*) AS BIGINT) AS n_texts,
    string_agg('- ' || text, chr(10) ORDER BY i) AS batch_text
FROM numbered GROUP BY 1
