log AS (FROM train_log),
${metric_lines},
entries AS (
    SELECT * EXCLUDE (rest), rest[1] AS batch_size
    FROM metric_lines WHERE len(rest) = 1 AND rest[1] > 0
)
