-- From `settings` and the `lessons` that each learns: naive Bayes models, and `trials` scored.
models AS (
    SELECT
        settings.*,
        'NB' AS model,
        0.0 AS intercept,
        count(*) FILTER (label = 0) AS rows_0,
        count(*) FILTER (label = 4) AS rows_1
    FROM settings LEFT JOIN lessons USING (model_id)
    GROUP BY ALL
),
weights AS (
    SELECT model_id, label // 4 AS slot, feature, sum(value) AS weight
    FROM lessons JOIN settings USING (model_id) JOIN cells USING (text, bits)
    GROUP BY ALL
),
${scored}
