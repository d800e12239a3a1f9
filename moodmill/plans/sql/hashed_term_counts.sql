WITH ${train_posts},
${vectors}
SELECT row_id, feature, n AS n_terms FROM posts JOIN counts USING (text)
