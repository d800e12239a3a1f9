WITH ${train_posts},
${terms},
${hashes},
buckets AS (
    SELECT feature_bits, code % (1 << feature_bits), count(DISTINCT term) AS held, count(*) AS uses
    FROM (
        SELECT term, code, unnest([12, 14, 16, 18, 20]) AS feature_bits
        FROM posts JOIN terms USING (text) JOIN hashes USING (term)
    )
    GROUP BY ALL
)
SELECT
    feature_bits,
    coalesce(sum(held), 0)::BIGINT AS n_terms,
    count(held) AS n_buckets,
    coalesce(sum(held) FILTER (held > 1), 0)::BIGINT AS n_colliding,
    coalesce(max(held), 0) AS max_terms,
    coalesce(sum(uses) FILTER (held > 1) / sum(uses), 0) AS colliding_share
FROM (SELECT unnest([12, 14, 16, 18, 20]) AS feature_bits) LEFT JOIN buckets USING (feature_bits)
GROUP BY ALL
