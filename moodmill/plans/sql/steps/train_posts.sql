posts AS (
    SELECT row_id, batch_no, feature0 AS label, feature1 AS text
    FROM train_tweets WHERE feature1 IS NOT NULL
),
labelled AS (FROM posts WHERE label IN (0, 4))
