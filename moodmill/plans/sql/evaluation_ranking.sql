WITH ${evaluation_entries},
pooled AS (
    SELECT
        classifier,
        features,
        batch_size,
        count(*) AS n_lines,
        count(DISTINCT file_id) AS n_files,
        min(accuracy) AS min_accuracy,
        max(accuracy) AS max_accuracy,
        sum(cm00)::BIGINT AS cm00,
        sum(cm04)::BIGINT AS cm04,
        sum(cm40)::BIGINT AS cm40,
        sum(cm44)::BIGINT AS cm44
    FROM entries
    WHERE is_consistent
    GROUP BY ALL
)
SELECT
    classifier,
    features,
    batch_size,
    n_lines,
    n_files,
    cm00 + cm04 + cm40 + cm44 AS n_rows,
    accuracy AS pooled_accuracy,
    min_accuracy,
    max_accuracy,
    f1_0,
    f1_4,
    (rank() OVER (ORDER BY round(accuracy, 9) DESC))::INTEGER AS place
FROM (SELECT *, ${metrics} FROM pooled)
