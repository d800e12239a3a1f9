-- From `models`, some of the saved versions: all `posts` scored by each.
weights AS (FROM model_weights),
trials AS (SELECT *, unnest((SELECT list(model_id) FROM models)) AS model_id FROM posts),
${terms},
widths AS (FROM models),
${cells},
${scored}
