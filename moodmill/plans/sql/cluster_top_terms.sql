WITH ${test_posts},
${assigned},
shares AS (
    SELECT cluster, term, count(DISTINCT row_id) AS n_rows, n_rows / any_value(size) AS share
    FROM (SELECT *, count(*) OVER (PARTITION BY cluster) AS size FROM assigned)
    JOIN terms USING (text)
    GROUP BY cluster, term
)
SELECT
    own.cluster,
    (row_number() OVER (
        PARTITION BY own.cluster
        ORDER BY round(own.share - coalesce(other.share, 0), 9) DESC, own.term
    ))::INTEGER AS place,
    own.term,
    own.n_rows,
    own.share AS own_share,
    coalesce(other.share, 0) AS other_share
FROM shares AS own
LEFT JOIN shares AS other ON other.term = own.term AND other.cluster != own.cluster
QUALIFY place <= 20
