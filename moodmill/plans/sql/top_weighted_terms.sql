WITH ${test_posts},
${terms},
${hashes},
${default_models},
masses AS (
    SELECT model, slot, feature, weight FROM default_models JOIN model_weights USING (model_id)
),
vocabulary AS (
    SELECT term, default_feature AS feature, count(DISTINCT row_id) AS n_rows
    FROM posts JOIN terms USING (text) JOIN hashes USING (term)
    GROUP BY ALL
),
looked_up AS (
    SELECT
        candidates.*,
        coalesce(sum(weight) FILTER (slot = 0), 0) AS w0,
        coalesce(sum(weight) FILTER (slot = 1), 0) AS w1
    FROM (SELECT *, unnest(['NB', 'SGD', 'PA']) AS model FROM vocabulary) AS candidates
    LEFT JOIN masses USING (model, feature)
    GROUP BY ALL
),
totals AS (
    SELECT
        coalesce(sum(weight) FILTER (slot = 0), 0) + 262144 AS total_0,
        coalesce(sum(weight) FILTER (slot = 1), 0) + 262144 AS total_1
    FROM masses WHERE model = 'NB'
),
weighted AS (
    SELECT
        *,
        unnest([0, 4]) AS label,
        if(
            model = 'NB',
            ln((w1 + 1) / (SELECT total_1 FROM totals))
            - ln((w0 + 1) / (SELECT total_0 FROM totals)),
            w0
        ) AS weight
    FROM looked_up
)
SELECT
    model AS classifier,
    label,
    (row_number() OVER (
        PARTITION BY model, label ORDER BY round(weight, 6) * if(label = 4, -1, 1), term
    ))::INTEGER AS place,
    term,
    feature,
    weight,
    n_rows
FROM weighted
QUALIFY place <= 25
