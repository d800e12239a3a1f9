WITH feed AS (FROM test_feed),
${records},
predictions AS (
    WITH ${classified}
    SELECT
        line_id,
        pos,
        max(prediction) FILTER (classifier = 'NB') AS nb_prediction,
        max(prediction) FILTER (classifier = 'SGD') AS sgd_prediction,
        max(prediction) FILTER (classifier = 'PA') AS pa_prediction
    FROM scored
    GROUP BY ALL
),
clusters AS (
    WITH ${assigned}
    FROM assigned
)
SELECT line_id, pos, received_at, label, nb_prediction, sgd_prediction, pa_prediction, cluster
FROM predictions JOIN clusters USING (line_id, pos)
