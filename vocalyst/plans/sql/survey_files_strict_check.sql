-- Per export with a header: width, line counts and readability.
WITH w AS (SELECT source_file, max(len(fields)) AS width FROM survey_rows WHERE line_no = 1 GROUP BY source_file),
d AS (SELECT DISTINCT ON (source_file, line_no) source_file, len(fields) AS n FROM survey_rows WHERE line_no >= 2)
SELECT w.source_file, CAST(w.width AS BIGINT) AS width, CAST(count(d.n) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE d.n > w.width) AS BIGINT) AS n_overlong,
    CAST(count(*) FILTER (WHERE d.n < w.width) AS BIGINT) AS n_short,
    count(*) FILTER (WHERE d.n > w.width) = 0 AS readable
FROM w LEFT JOIN d USING (source_file) GROUP BY w.source_file, w.width
