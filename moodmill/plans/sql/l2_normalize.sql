WITH ${train_posts},
${vectors}
SELECT row_id, coalesce(feature, -1) AS feature, batch_no, label, coalesce(value, 0) AS value
FROM posts LEFT JOIN cells USING (text)
