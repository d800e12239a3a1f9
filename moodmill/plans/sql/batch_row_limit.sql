WITH ${train_posts}
SELECT
    row_id,
    batch_no,
    (row_number() OVER (PARTITION BY batch_no ORDER BY row_id))::INTEGER AS place,
    label,
    text,
    count(*) OVER (PARTITION BY batch_no) AS n_batch
FROM posts
QUALIFY place <= 5000
