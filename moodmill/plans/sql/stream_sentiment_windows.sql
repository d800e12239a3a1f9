WITH ${test_posts},
${classified}
SELECT
    to_timestamp(floor(epoch(posted_at) / 600) * 600) AS window_start,
    count(*) AS n_rows,
    count(*) FILTER (prediction = 4) AS n_positive,
    n_positive / n_rows AS positive_share,
    count(*) FILTER (label IN (0, 4)) AS n_labelled,
    avg((prediction = label)::INTEGER) FILTER (label IN (0, 4)) AS accuracy
FROM scored
WHERE classifier = 'NB' AND posted_at IS NOT NULL
GROUP BY window_start
