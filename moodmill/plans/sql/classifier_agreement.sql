WITH ${test_posts},
${classified}
SELECT
    a.classifier AS classifier_a,
    b.classifier AS classifier_b,
    count(*) FILTER (a.prediction = label AND b.prediction = label) AS both_right,
    count(*) FILTER (a.prediction = label AND b.prediction != label) AS only_a_right,
    count(*) FILTER (a.prediction != label AND b.prediction = label) AS only_b_right,
    count(*) FILTER (a.prediction != label AND b.prediction != label) AS both_wrong,
    avg((a.prediction = b.prediction)::INTEGER) AS agreement,
    (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM tested AS a JOIN tested AS b USING (row_id, label)
WHERE a.classifier < b.classifier
GROUP BY a.classifier, b.classifier
