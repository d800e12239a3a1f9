WITH ${test_posts},
${classified},
candidates AS (
    SELECT DISTINCT
        classifier,
        round(margin, 6) AS threshold,
        count(*) FILTER (label = 0) OVER everything
        - count(*) FILTER (label = 0) OVER at_or_above AS cm00,
        count(*) FILTER (label = 0) OVER at_or_above AS cm04,
        count(*) FILTER (label = 4) OVER everything
        - count(*) FILTER (label = 4) OVER at_or_above AS cm40,
        count(*) FILTER (label = 4) OVER at_or_above AS cm44
    FROM tested
    WHERE margin IS NOT NULL
    WINDOW
        everything AS (PARTITION BY classifier),
        at_or_above AS (PARTITION BY classifier ORDER BY round(margin, 6) DESC)
)
SELECT *, ${accuracy}
FROM candidates
QUALIFY row_number() OVER (PARTITION BY classifier ORDER BY cm00 + cm44 DESC, threshold) = 1
