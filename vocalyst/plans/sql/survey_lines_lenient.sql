-- Data lines padded with nulls to the header width; longer lines skipped.
WITH w AS (SELECT source_file, max(len(fields)) AS width FROM survey_rows WHERE line_no = 1 GROUP BY source_file),
d AS (SELECT DISTINCT ON (source_file, line_no) * FROM survey_rows WHERE line_no >= 2)
SELECT d.source_file, d.line_no, list_transform(range(w.width), lambda i: nullif(d.fields[i + 1], '')) AS "values"
FROM d JOIN w USING (source_file) WHERE len(d.fields) <= w.width
