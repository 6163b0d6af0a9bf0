-- Published survey feedback per customer, largest first.
SELECT customer, CAST(count(*) AS BIGINT) AS n,
    CAST(row_number() OVER (ORDER BY count(*) DESC, customer ASC NULLS FIRST) AS BIGINT) AS rank
FROM backlog_items  GROUP BY customer
