WITH ${training_entries},
marked AS (
    SELECT
        *,
        batch_no <= lag(batch_no) OVER (PARTITION BY file_id, classifier ORDER BY line_no)
            AS restarted
    FROM entries
)
SELECT
    file_id,
    line_no,
    classifier,
    (1 + count(*) FILTER (restarted) OVER curve)::INTEGER AS run_no,
    batch_no,
    row_number() OVER curve AS step,
    (sum(batch_size) OVER curve)::BIGINT AS nominal_rows,
    accuracy,
    avg(accuracy) OVER (curve ROWS 4 PRECEDING) AS smooth_accuracy,
    max(accuracy) OVER curve AS best_accuracy
FROM marked
WINDOW curve AS (PARTITION BY file_id, classifier ORDER BY line_no)
