-- From `feed`: its `lines` with their batches, their `records`, and the `posts` among those.
lines AS (
    SELECT
        *,
        date_trunc('second', received_at) AS batch_start,
        dense_rank() OVER (ORDER BY date_trunc('second', received_at)) AS batch_no,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN json_extract(payload, '$$.*') END
        END AS members
    FROM feed
),
records AS (
    SELECT
        * EXCLUDE (member),
        CASE WHEN regexp_full_match((member ->> 'feature0'), '[+-]?[0-9]+')
            THEN try_cast((member ->> 'feature0') AS INTEGER)
        END AS label,
        (member ->> 'feature1') AS text
    FROM (
        SELECT
            * EXCLUDE (payload, members),
            (generate_subscripts(members, 1) - 1)::INTEGER AS pos,
            unnest(members) AS member
        FROM lines
    )
),
posts AS (FROM records WHERE text IS NOT NULL),
labelled AS (FROM posts WHERE label IN (0, 4))
