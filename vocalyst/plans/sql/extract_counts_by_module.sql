-- Published ticket extracts per module, largest first.
SELECT module, CAST(count(*) AS BIGINT) AS n,
    CAST(row_number() OVER (ORDER BY count(*) DESC, module ASC NULLS FIRST) AS BIGINT) AS rank
FROM ticket_extracts  GROUP BY module
