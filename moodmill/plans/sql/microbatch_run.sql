WITH feed AS (FROM train_feed),
${records}
SELECT
    lines.batch_no,
    lines.batch_start,
    count(DISTINCT line_id) AS n_lines,
    count(pos) AS n_records,
    count(text) FILTER (label IN (0, 4)) AS n_labelled
FROM lines LEFT JOIN records USING (line_id)
GROUP BY ALL
