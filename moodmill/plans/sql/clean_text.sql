WITH ${train_posts},
${tokens},
words AS (
    SELECT text, string_agg(normalized, ' ' ORDER BY pos) AS joined
    FROM tokens WHERE fate IN ('too_short', 'term')
    GROUP BY ALL
)
SELECT
    row_id, batch_no, feature0 AS label, if(feature1 IS NULL, NULL, coalesce(joined, '')) AS cleaned
FROM train_tweets LEFT JOIN words ON text = feature1
