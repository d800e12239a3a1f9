WITH ${test_posts},
${classified}
SELECT
    batch_no,
    classifier,
    count(*) AS n_rows,
    count(*) FILTER (prediction = label) AS n_correct,
    (sum(n_rows) OVER so_far)::BIGINT AS n_so_far,
    sum(n_correct) OVER so_far / sum(n_rows) OVER so_far AS accuracy_so_far,
    sum(n_correct) OVER recent / sum(n_rows) OVER recent AS recent_accuracy
FROM tested
GROUP BY batch_no, classifier
WINDOW
    so_far AS (PARTITION BY classifier ORDER BY batch_no),
    recent AS (PARTITION BY classifier ORDER BY batch_no ROWS 2 PRECEDING)
