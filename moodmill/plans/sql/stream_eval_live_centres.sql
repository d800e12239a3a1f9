WITH feed AS (FROM test_feed),
${records},
in_force AS (
    SELECT batch_no, model_id, rows_0 + rows_1 > 0 AS is_trained
    FROM (SELECT DISTINCT batch_no, batch_start FROM lines)
    JOIN model_versions ON saved_at <= batch_start
    WHERE model = 'KM' AND feature_bits = 18 AND batch_size = 5000
    QUALIFY row_number() OVER (PARTITION BY batch_no ORDER BY saved_at DESC, model_id DESC) = 1
),
trials AS (FROM posts LEFT JOIN in_force USING (batch_no)),
${nearest}
SELECT
    batch_no,
    model_id,
    count(*) AS n_rows,
    if(is_trained, count(*) FILTER (cluster = 0), NULL) AS n_cluster_0,
    if(is_trained, avg((cluster = if(label = 4, 0, 1))::INTEGER), NULL) AS accuracy
FROM assigned
GROUP BY batch_no, model_id, is_trained
