WITH ${train_posts},
${vectors},
${default_models},
old AS (FROM default_models WHERE model = 'NB'),
masses AS (
    SELECT 4 * slot AS label, feature, weight FROM model_weights JOIN old USING (model_id)
    UNION ALL
    SELECT label, feature, value FROM labelled JOIN cells USING (text)
),
documents AS (
    SELECT unnest([0, 4]) AS label, unnest([rows_0, rows_1]) AS n FROM old
    UNION ALL
    SELECT label, 1 FROM labelled
)
SELECT label, feature, sum(weight) AS mass, n_docs, sum(mass) OVER (PARTITION BY label) AS total
FROM masses JOIN (SELECT label, sum(n)::BIGINT AS n_docs FROM documents GROUP BY ALL) USING (label)
GROUP BY label, feature, n_docs
