-- From `posts`: the `tokens` of every distinct text.
tokens AS (
    SELECT
        *,
        lower(regexp_replace(replace(token, '.', ' '), '[!?'']', '', 'g')) AS normalized,
        CASE
            WHEN NOT regexp_full_match(normalized, '[\p{L}\p{N}]+') THEN 'not_alnum'
            WHEN normalized IN (SELECT word FROM stop_words) THEN 'stop_word'
            WHEN length(normalized) = 1 THEN 'too_short'
            ELSE 'term'
        END AS fate
    FROM (
        SELECT text, (generate_subscripts(pieces, 1) - 1)::INTEGER AS pos, unnest(pieces) AS token
        FROM (
            SELECT text, regexp_extract_all(text, '[^\s\p{Z}\x0b\x1c-\x1f\x{85}]+') AS pieces
            FROM (SELECT DISTINCT text FROM posts)
        )
    )
)
