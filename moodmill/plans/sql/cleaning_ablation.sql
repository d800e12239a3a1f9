WITH ${train_and_test},
-- Each way of cleaning gets its own copy of a text, marked by a token that cleaning removes.
posts AS (
    SELECT
        * EXCLUDE (text),
        '#' || model_id || ' '
        || if(model_id = 'split_full_stops', replace(text, '.', ' '), text) AS text
    FROM (
        SELECT *, unnest(['standard', 'keep_stop_words', 'split_full_stops']) AS model_id
        FROM (SELECT *, false AS is_test FROM train UNION ALL SELECT *, true FROM test)
    )
),
${tokens},
terms AS (
    SELECT text, normalized AS term
    FROM tokens
    WHERE fate = 'term'
        OR (starts_with(text, '#keep_stop_words') AND fate = 'stop_word' AND length(normalized) > 1)
),
widths AS (SELECT 18 AS bits),
${cells},
settings AS (
    SELECT
        unnest(['standard', 'keep_stop_words', 'split_full_stops']) AS model_id,
        18 AS bits,
        1.0::DOUBLE AS alpha
),
lessons AS (FROM posts WHERE NOT is_test),
trials AS (FROM posts WHERE is_test),
${learned},
kept AS (
    SELECT model_id, count(term) AS n_train_terms, count(label) - count(term) AS n_zero_rows
    FROM settings LEFT JOIN lessons USING (model_id) LEFT JOIN terms USING (text)
    GROUP BY ALL
)
SELECT model_id AS cleaning, n_train_terms, n_zero_rows, ${confusion}, ${accuracy}
FROM kept LEFT JOIN scored USING (model_id)
GROUP BY model_id, n_train_terms, n_zero_rows
