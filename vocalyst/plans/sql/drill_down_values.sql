-- Non-empty customer values most frequent first.
SELECT customer, CAST(count(*) AS BIGINT) AS n,
    CAST(row_number() OVER (ORDER BY count(*) DESC, customer ASC NULLS FIRST) AS BIGINT) AS rank
FROM backlog_items WHERE customer IS NOT NULL AND customer <> '' GROUP BY customer
