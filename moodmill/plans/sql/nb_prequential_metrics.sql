WITH ${train_posts},
${vectors},
settings AS (SELECT DISTINCT batch_no AS model_id, 18 AS bits, 1.0::DOUBLE AS alpha FROM labelled),
lessons AS (SELECT model_id, label, text FROM settings JOIN labelled ON batch_no < model_id),
trials AS (SELECT *, batch_no AS model_id FROM labelled),
${learned}
SELECT batch_no, rows_0 + rows_1 AS n_trained, ${confusion}, ${metrics}
FROM scored JOIN models USING (model_id)
WHERE n_trained > 0
GROUP BY batch_no, n_trained
