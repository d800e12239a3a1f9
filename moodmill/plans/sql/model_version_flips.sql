WITH ${test_posts},
models AS (
    SELECT
        *,
        feature_bits AS bits,
        1.0::DOUBLE AS alpha,
        lag(model_id) OVER (
            PARTITION BY model, feature_bits, batch_size ORDER BY saved_at, model_id
        ) AS previous_id
    FROM model_versions WHERE model IN ('NB', 'SGD', 'PA') AND rows_0 + rows_1 > 0
),
${scored_by_versions},
verdicts AS (
    SELECT model_id, row_id, prediction = label AS is_right FROM scored WHERE label IN (0, 4)
)
SELECT
    m.model_id,
    previous_id,
    model AS classifier,
    count(*) AS n_rows,
    count(*) FILTER (newer.is_right) AS n_correct,
    count(*) FILTER (newer.is_right AND NOT older.is_right) AS n_fixed,
    count(*) FILTER (older.is_right AND NOT newer.is_right) AS n_broken
FROM models AS m
JOIN verdicts AS newer ON newer.model_id = m.model_id
JOIN verdicts AS older ON older.model_id = previous_id AND older.row_id = newer.row_id
GROUP BY ALL
