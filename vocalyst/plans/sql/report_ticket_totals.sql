-- Tickets loaded, texts analysed and batches formed.
SELECT CAST(count(*) AS BIGINT) AS n_tickets, CAST(count(text) AS BIGINT) AS n_analyzed,
    CAST(ceil(count(text) / 50) AS BIGINT) AS n_batches
FROM ticket_extracts
