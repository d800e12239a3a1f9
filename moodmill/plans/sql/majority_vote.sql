WITH ${test_posts},
${classified},
votes AS (
    SELECT
        row_id,
        batch_no,
        label,
        mode(tested.prediction) AS prediction,
        count(DISTINCT tested.prediction) = 1 AS is_unanimous
    FROM tested
    GROUP BY ALL
)
SELECT
    batch_no,
    ${confusion},
    ${metrics},
    count(*) FILTER (is_unanimous) AS n_unanimous,
    count(*) FILTER (is_unanimous AND prediction = label) AS n_unanimous_right
FROM votes
GROUP BY batch_no
