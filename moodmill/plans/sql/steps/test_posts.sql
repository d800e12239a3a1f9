posts AS (
    SELECT row_id, batch_no, posted_at, feature0 AS label, feature1 AS text
    FROM test_tweets WHERE feature1 IS NOT NULL
),
labelled AS (FROM posts WHERE label IN (0, 4))
