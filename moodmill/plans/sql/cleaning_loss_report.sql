WITH ${train_posts},
${tokens},
traced AS (SELECT *, replace(normalized, ' ', '') AS unstopped FROM tokens)
SELECT
    batch_no,
    count(DISTINCT row_id) AS n_rows,
    count(token) AS n_tokens,
    count(*) FILTER (fate = 'not_alnum') AS n_not_alnum,
    count(*) FILTER (fate = 'stop_word') AS n_stop_words,
    count(*) FILTER (fate = 'too_short') AS n_too_short,
    count(*) FILTER (fate = 'term') AS n_terms,
    count(*) FILTER (
        fate = 'not_alnum'
        AND regexp_full_match(unstopped, '[\p{L}\p{N}]{2,}')
        AND unstopped NOT IN (SELECT word FROM stop_words)
    ) AS n_full_stop,
    n_rows - count(DISTINCT row_id) FILTER (fate = 'term') AS n_zero_rows
FROM posts LEFT JOIN traced USING (text)
GROUP BY batch_no
