-- The newest report of each kind, or a notice when none exists.
WITH kinds(kind) AS (VALUES ('epics'), ('sales')),
latest AS (
    SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY kind ORDER BY created_at DESC, report_id DESC) = 1
)
SELECT k.kind, l.report_id, l.created_at, coalesce(l.markdown, 'Kein Report gefunden.') AS markdown
FROM kinds k LEFT JOIN latest l USING (kind)
