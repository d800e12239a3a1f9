-- From `trials`, which pair a text with one of `models`, and `weights`: the trials `scored`.
totals AS (
    SELECT
        model_id,
        coalesce(sum(weight) FILTER (slot = 0), 0) + any_value(alpha * (1 << bits)) AS total_0,
        coalesce(sum(weight) FILTER (slot = 1), 0) + any_value(alpha * (1 << bits)) AS total_1
    FROM models LEFT JOIN weights USING (model_id)
    GROUP BY ALL
),
products AS (
    SELECT
        model_id,
        text,
        sum(value * w0) AS dot,
        sum(if(model = 'NB', value * ln((coalesce(w0, 0) + alpha) / total_0), 0)) AS likelihood_0,
        sum(if(model = 'NB', value * ln((coalesce(w1, 0) + alpha) / total_1), 0)) AS likelihood_4
    FROM (SELECT DISTINCT model_id, text FROM trials)
    JOIN models USING (model_id)
    JOIN totals USING (model_id)
    JOIN cells USING (text, bits)
    LEFT JOIN (
        SELECT
            model_id,
            feature,
            sum(weight) FILTER (slot = 0) AS w0,
            sum(weight) FILTER (slot = 1) AS w1
        FROM weights
        GROUP BY ALL
    ) USING (model_id, feature)
    GROUP BY ALL
),
scored AS (
    SELECT
        trials.*,
        model AS classifier,
        ln(nullif(rows_0, 0) / (rows_0 + rows_1)) + coalesce(likelihood_0, 0) AS score_0,
        ln(nullif(rows_1, 0) / (rows_0 + rows_1)) + coalesce(likelihood_4, 0) AS score_4,
        if(model = 'NB', score_4 - score_0, intercept + coalesce(dot, 0)) AS margin,
        if(coalesce(margin > 1e-9, score_4 IS NOT NULL), 4, 0) AS prediction
    FROM trials JOIN models USING (model_id) LEFT JOIN products USING (model_id, text)
)
