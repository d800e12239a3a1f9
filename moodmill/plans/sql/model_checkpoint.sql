WITH ${train_posts},
${vectors},
versions AS (
    SELECT row_number() OVER (ORDER BY batch_no NULLS FIRST) - 1 AS version, batch_no
    FROM (SELECT batch_no FROM labelled UNION SELECT NULL)
)
SELECT
    version,
    v.label,
    v.batch_no,
    count(DISTINCT row_id) AS n_docs,
    count(DISTINCT feature) AS n_features,
    coalesce(sum(value), 0) AS total
FROM (SELECT *, unnest([0, 4]) AS label FROM versions) AS v
LEFT JOIN labelled AS p ON p.label = v.label AND p.batch_no <= v.batch_no
LEFT JOIN cells USING (text)
GROUP BY ALL
