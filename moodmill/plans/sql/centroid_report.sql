WITH versions AS (
    SELECT
        *, (row_number() OVER history)::INTEGER AS version_no, lag(model_id) OVER history AS old_id
    FROM model_versions
    WHERE model = 'KM'
    WINDOW history AS (PARTITION BY feature_bits, batch_size ORDER BY saved_at, model_id)
),
earlier AS (
    SELECT v.model_id, slot, feature, weight AS old_weight
    FROM versions AS v JOIN model_weights AS w ON w.model_id = old_id
)
SELECT
    model_id,
    slot AS cluster,
    feature,
    version_no,
    if(slot = 0, rows_0, rows_1) AS n_rows,
    coalesce(weight, 0) AS value,
    coalesce(weight, 0) - coalesce(old_weight, 0) AS change
FROM (FROM model_weights FULL JOIN earlier USING (model_id, slot, feature))
JOIN versions USING (model_id)
