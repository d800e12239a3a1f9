WITH ${test_posts},
${tokens}
SELECT row_id, pos, token, normalized, fate FROM posts JOIN tokens USING (text)
