-- The current model of each kind at the default settings; a missing one counts as blank.
${current_versions},
default_models AS (
    SELECT
        coalesce(model_id, -place) AS model_id,
        model,
        feature_bits AS bits,
        1.0::DOUBLE AS alpha,
        coalesce(rows_0, 0) AS rows_0,
        coalesce(rows_1, 0) AS rows_1,
        coalesce(intercept, 0) AS intercept
    FROM (
        VALUES (1, 'NB', 18, 10000), (2, 'SGD', 18, 10000), (3, 'PA', 18, 10000),
            (4, 'KM', 18, 5000)
    ) AS wanted (place, model, feature_bits, batch_size)
    LEFT JOIN current_versions USING (model, feature_bits, batch_size)
)
