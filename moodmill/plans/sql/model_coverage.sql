WITH ${test_posts},
${vectors},
${default_models},
known AS (
    SELECT DISTINCT model AS classifier, feature, true AS is_known
    FROM default_models JOIN model_weights USING (model_id)
)
SELECT
    batch_no,
    classifier,
    count(DISTINCT row_id) AS n_rows,
    coalesce(sum(n), 0)::BIGINT AS n_terms,
    coalesce(sum(n) FILTER (is_known IS NULL), 0)::BIGINT AS n_unseen,
    n_unseen / nullif(n_terms, 0) AS unseen_share,
    n_rows - count(DISTINCT row_id) FILTER (is_known) AS n_blind_rows
FROM (SELECT *, unnest(['NB', 'SGD', 'PA']) AS classifier FROM posts LEFT JOIN counts USING (text))
LEFT JOIN known USING (classifier, feature)
GROUP BY batch_no, classifier
