train AS (
    SELECT batch_no, feature0 AS label, feature1 AS text
    FROM train_tweets WHERE feature1 IS NOT NULL AND feature0 IN (0, 4)
),
test AS (
    SELECT batch_no, feature0 AS label, feature1 AS text
    FROM test_tweets WHERE feature1 IS NOT NULL AND feature0 IN (0, 4)
)
