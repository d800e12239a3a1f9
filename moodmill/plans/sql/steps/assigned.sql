-- From `posts`: all of them `assigned` to the default centres.
${default_models},
trials AS (
    SELECT *, (SELECT model_id FROM default_models WHERE model = 'KM') AS model_id FROM posts
),
${nearest}
