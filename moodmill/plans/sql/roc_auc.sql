WITH ${test_posts},
${classified},
-- The rank-sum form: equal margins share the mean of their ranks.
ranked AS (
    SELECT classifier, label, (rank() OVER ladder + count(*) OVER ladder) / 2 AS mean_rank
    FROM tested
    WHERE margin IS NOT NULL
    WINDOW ladder AS (PARTITION BY classifier ORDER BY round(margin, 6))
)
SELECT
    model AS classifier,
    count(*) FILTER (label = 0) AS n_0,
    count(*) FILTER (label = 4) AS n_4,
    (sum(mean_rank) FILTER (label = 4) - n_4 * (n_4 + 1) / 2) / nullif(n_0 * n_4, 0) AS auc
FROM models LEFT JOIN ranked ON ranked.classifier = model
GROUP BY model
