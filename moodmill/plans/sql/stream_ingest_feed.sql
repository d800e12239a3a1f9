WITH feed AS (
    SELECT 'train' AS name, * FROM train_feed UNION ALL SELECT 'test' AS name, * FROM test_feed
),
${records}
SELECT name AS feed, line_id, pos, batch_start, label, text FROM labelled
