WITH ${train_posts},
${vectors},
numbered AS (SELECT *, row_number() OVER (ORDER BY batch_no, row_id) - 1 AS place FROM labelled),
-- A model is named by the number of posts that it has learned.
trials AS (
    SELECT *, place // batch_size + 1 AS step, place // batch_size * batch_size AS model_id
    FROM (SELECT *, unnest([1000, 5000, 10000]::BIGINT[]) AS batch_size FROM numbered)
    WHERE step > 1
),
settings AS (SELECT DISTINCT model_id, 18 AS bits, 1.0::DOUBLE AS alpha FROM trials),
lessons AS (SELECT model_id, label, text FROM settings JOIN numbered ON place < model_id),
${learned}
SELECT
    batch_size,
    step,
    count(*) AS n_rows,
    count(*) FILTER (prediction = label) AS n_correct,
    n_correct / n_rows AS accuracy,
    sum(n_correct) OVER so_far / sum(n_rows) OVER so_far AS accuracy_so_far
FROM scored
GROUP BY batch_size, step
WINDOW so_far AS (PARTITION BY batch_size ORDER BY step)
