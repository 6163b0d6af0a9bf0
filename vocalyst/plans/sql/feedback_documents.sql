-- Backlog then extract rows, numbered from 0, rendered as searchable text.
WITH stacked AS (
    SELECT 0 AS src, row_no, coalesce(customer, '') AS customer, '' AS module, coalesce(text, '') AS text FROM backlog_items
    UNION ALL
    SELECT 1, row_no, '', coalesce(module, ''), coalesce(text, '') FROM ticket_extracts
)
SELECT CAST(row_number() OVER (ORDER BY src, row_no) - 1 AS BIGINT) AS row_id,
    'Kunde/Modul: ' || customer || ' ' || module || ' | Feedback: ' || text AS content
FROM stacked
