WITH ${current_versions},
candidates AS (
    SELECT *, feature_bits AS bits, 1.0::DOUBLE AS alpha
    FROM current_versions WHERE model IN ('NB', 'SGD', 'PA') AND rows_0 + rows_1 > 0
),
promoted AS (
    WITH ${test_posts},
    models AS (FROM candidates),
    ${scored_by_versions}
    SELECT DISTINCT ON (classifier) model_id
    FROM scored
    WHERE label IN (0, 4)
    GROUP BY classifier, model_id
    ORDER BY count(*) FILTER (prediction = label) DESC, model_id DESC
),
verdicts AS (
    WITH feed AS (FROM test_feed),
    ${records},
    models AS (FROM candidates SEMI JOIN promoted USING (model_id)),
    ${scored_by_versions}
    FROM scored
)
SELECT line_id, pos, classifier, model_id, feature_bits, batch_size, label, margin, prediction
FROM verdicts JOIN candidates USING (model_id)
