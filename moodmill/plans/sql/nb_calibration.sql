WITH ${test_posts},
${classified},
forecasts AS (
    SELECT 1 / (1 + exp(-margin)) AS p, label / 4 AS y
    FROM tested WHERE classifier = 'NB' AND margin IS NOT NULL
)
SELECT
    least(floor(10 * p), 9)::INTEGER AS bin,
    count(*) AS n_rows,
    avg(p) AS mean_p,
    avg(y) AS share_4,
    avg((p - y) ** 2) AS brier
FROM forecasts
GROUP BY ALL
