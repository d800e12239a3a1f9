log AS (FROM test_log),
${metric_lines},
logged AS (
    SELECT
        * EXCLUDE (rest),
        try_cast(rest[1] AS INTEGER) AS features,
        rest[2] AS cm00,
        rest[3] AS cm04,
        rest[4] AS cm40,
        rest[5] AS cm44,
        rest[6] AS batch_size
    FROM metric_lines
    WHERE len(rest) = 6 AND features > 0 AND batch_size > 0
        AND least(cm00, cm04, cm40, cm44) >= 0 AND cm00 + cm04 + cm40 + cm44 > 0
),
recomputed AS (
    SELECT file_id, line_no, ${metrics}
    FROM (SELECT file_id, line_no, cm00, cm04, cm40, cm44 FROM logged)
),
entries AS (
    SELECT
        l.*,
        greatest(
            abs(l.accuracy - r.accuracy),
            abs(l.recall_0 - r.recall_0),
            abs(l.recall_4 - r.recall_4),
            abs(l.precision_0 - r.precision_0),
            abs(l.precision_4 - r.precision_4),
            abs(coalesce(l.f1_0, -1) - coalesce(r.f1_0, -1)),
            abs(coalesce(l.f1_4, -1) - coalesce(r.f1_4, -1))
        ) <= 1e-9 AS is_consistent
    FROM logged AS l JOIN recomputed AS r USING (file_id, line_no)
)
