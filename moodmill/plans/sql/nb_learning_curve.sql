WITH ${train_and_test},
posts AS (FROM train UNION ALL FROM test),
${vectors},
settings AS (SELECT DISTINCT batch_no AS model_id, 18 AS bits, 1.0::DOUBLE AS alpha FROM train),
lessons AS (SELECT model_id, label, text FROM settings JOIN train ON batch_no <= model_id),
trials AS (SELECT label, text, unnest((SELECT list(model_id) FROM settings)) AS model_id FROM test),
${learned}
SELECT model_id AS batch_no, rows_0 + rows_1 AS n_trained, ${confusion}, ${accuracy}
FROM models LEFT JOIN scored USING (model_id)
GROUP BY model_id, n_trained
