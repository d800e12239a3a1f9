WITH ${default_models},
outcomes AS (
    SELECT *, target = lower(model) OR (target = 'all' AND model != 'KM') AS is_reset
    FROM (SELECT *, unnest(['nb', 'sgd', 'pa', 'all', 'km']) AS target FROM default_models)
)
SELECT
    target,
    model,
    if(is_reset, 0, rows_0 + rows_1) AS n_learned,
    (SELECT count(*) FROM model_weights AS w WHERE w.model_id = o.model_id AND NOT is_reset)
        AS n_weights,
    if(is_reset, 0, intercept) AS intercept
FROM outcomes AS o
