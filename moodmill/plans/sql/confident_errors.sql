WITH ${test_posts},
${classified}
SELECT
    classifier,
    label,
    (row_number() OVER (
        PARTITION BY classifier, label ORDER BY round(abs(margin), 6) DESC, row_id
    ))::INTEGER AS place,
    row_id,
    margin,
    text
FROM tested
WHERE prediction != label AND margin IS NOT NULL
QUALIFY place <= 50
