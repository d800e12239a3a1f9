WITH ${current_versions}
SELECT
    model,
    feature_bits,
    batch_size,
    model_id,
    saved_at,
    rows_0 + rows_1 AS n_learned,
    (SELECT count(*) FROM model_weights AS w WHERE w.model_id = c.model_id) AS n_weights,
    n_versions
FROM current_versions AS c
JOIN (
    SELECT model, feature_bits, batch_size, count(*) AS n_versions FROM model_versions GROUP BY ALL
) USING (model, feature_bits, batch_size)
