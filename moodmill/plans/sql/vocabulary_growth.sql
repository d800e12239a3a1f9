WITH ${train_posts},
${terms},
${hashes},
uses AS (
    SELECT
        batch_no,
        term,
        default_feature,
        batch_no = min(batch_no) OVER (PARTITION BY term) AS is_new_term,
        batch_no = min(batch_no) OVER (PARTITION BY default_feature) AS is_new_bucket
    FROM posts JOIN terms USING (text) JOIN hashes USING (term)
)
SELECT
    batch_no,
    count(DISTINCT term) AS n_terms,
    count(DISTINCT term) FILTER (is_new_term) AS n_new_terms,
    (sum(n_new_terms) OVER (ORDER BY batch_no))::BIGINT AS n_terms_so_far,
    count(DISTINCT default_feature) FILTER (is_new_bucket) AS n_new_buckets,
    (sum(n_new_buckets) OVER (ORDER BY batch_no))::BIGINT AS n_buckets_so_far
FROM (SELECT DISTINCT batch_no FROM train_tweets) LEFT JOIN uses USING (batch_no)
GROUP BY batch_no
