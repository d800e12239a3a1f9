-- From `feed`: the `rejects`, lines and records that the classifiers cannot use.
${records},
rejects AS (
    SELECT
        batch_no,
        line_id,
        -1 AS pos,
        received_at,
        if(members IS NULL, 'bad_line', 'empty_envelope') AS fault
    FROM lines WHERE members IS NULL OR len(members) = 0
    UNION ALL
    SELECT
        batch_no,
        line_id,
        pos,
        received_at,
        CASE
            WHEN text IS NULL THEN 'no_text'
            WHEN label IS NULL THEN 'no_label'
            WHEN label NOT IN (0, 4) THEN 'unknown_label'
        END AS fault
    FROM records WHERE fault IS NOT NULL
)
