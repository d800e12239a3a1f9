WITH ${train_posts},
${terms},
${hashes}
SELECT
    term,
    default_feature AS feature,
    count(*) AS n_uses,
    count(DISTINCT row_id) AS n_rows,
    count(DISTINCT row_id) FILTER (label = 0) AS n_rows_0,
    count(DISTINCT row_id) FILTER (label = 4) AS n_rows_4,
    count(*) OVER (PARTITION BY default_feature) AS n_bucket_terms
FROM posts JOIN terms USING (text) JOIN hashes USING (term)
GROUP BY term, default_feature
