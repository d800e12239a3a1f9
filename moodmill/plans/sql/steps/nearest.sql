-- From `trials`, which pair a text with a cluster model: the trials `assigned`.
${vectors},
centre_lengths AS (
    SELECT
        model_id,
        sum(weight * weight) FILTER (slot = 0) AS length_0,
        sum(weight * weight) FILTER (slot = 1) AS length_1
    FROM model_weights
    GROUP BY ALL
),
centre_products AS (
    SELECT
        model_id,
        text,
        1 AS own_length,
        sum(value * weight) FILTER (slot = 0) AS dot_0,
        sum(value * weight) FILTER (slot = 1) AS dot_1
    FROM (SELECT DISTINCT model_id, text FROM trials)
    JOIN cells USING (text)
    LEFT JOIN model_weights USING (model_id, feature)
    GROUP BY ALL
),
assigned AS (
    SELECT
        trials.*,
        coalesce(own_length, 0) AS sq_length,
        sq_length - 2 * coalesce(dot_0, 0) + coalesce(length_0, 0) AS distance_0,
        sq_length - 2 * coalesce(dot_1, 0) + coalesce(length_1, 0) AS distance_1,
        if(distance_0 <= distance_1 + 1e-9, 0, 1) AS cluster,
        if(cluster = 0, distance_0, distance_1) AS sq_distance
    FROM trials
    LEFT JOIN centre_lengths USING (model_id)
    LEFT JOIN centre_products USING (model_id, text)
)
