WITH ${test_posts},
${assigned}
SELECT
    batch_no,
    count(*) FILTER (label = 4 AND cluster = 0) AS n00,
    count(*) FILTER (label = 4 AND cluster = 1) AS n01,
    count(*) FILTER (label IS DISTINCT FROM 4 AND cluster = 0) AS n10,
    count(*) FILTER (label IS DISTINCT FROM 4 AND cluster = 1) AS n11,
    (n00 + n11) / count(*) AS accuracy,
    greatest(accuracy, 1 - accuracy) AS best_accuracy
FROM assigned
GROUP BY batch_no
