WITH ${train_and_test},
posts AS (FROM train UNION ALL FROM test),
${terms},
widths AS (SELECT unnest([12, 14, 16, 18, 20]) AS bits),
${cells},
settings AS (SELECT bits AS model_id, bits, 1.0::DOUBLE AS alpha FROM widths),
lessons AS (SELECT *, unnest((SELECT list(bits) FROM widths)) AS model_id FROM train),
trials AS (SELECT *, unnest((SELECT list(bits) FROM widths)) AS model_id FROM test),
${learned}
SELECT
    s.model_id AS feature_bits,
    (SELECT count(DISTINCT feature) FROM weights AS w WHERE w.model_id = s.model_id) AS n_buckets,
    ${confusion},
    ${accuracy}
FROM settings AS s LEFT JOIN scored USING (model_id)
GROUP BY s.model_id
