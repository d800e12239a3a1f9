WITH ${test_posts},
${current_versions},
models AS (
    SELECT *, feature_bits AS bits, 1.0::DOUBLE AS alpha
    FROM current_versions WHERE model IN ('NB', 'SGD', 'PA') AND rows_0 + rows_1 > 0
),
${scored_by_versions}
SELECT
    classifier,
    feature_bits,
    batch_size,
    model_id,
    ${confusion},
    ${accuracy},
    (rank() OVER (ORDER BY cm00 + cm44 DESC))::INTEGER AS place
FROM scored JOIN models USING (model_id)
WHERE label IN (0, 4)
GROUP BY classifier, feature_bits, batch_size, model_id
