WITH ${train_posts},
${vectors},
folded AS (SELECT *, ((row_id % 5 + 5) % 5)::INTEGER AS fold FROM labelled),
trials AS (
    SELECT *, smoothing || '/' || fold AS model_id
    FROM (SELECT *, unnest(['0.01', '0.1', '1', '10']) AS smoothing FROM folded)
),
settings AS (
    SELECT DISTINCT model_id, 18 AS bits, smoothing::DOUBLE AS alpha, fold AS left_out FROM trials
),
lessons AS (SELECT model_id, label, text FROM settings JOIN folded ON fold != left_out),
${learned},
results AS (
    SELECT
        smoothing AS alpha,
        fold,
        count(*) AS n_rows,
        count(*) FILTER (prediction = label) AS n_correct,
        n_correct / n_rows AS accuracy,
        sum(n_correct) OVER folds / sum(n_rows) OVER folds AS pooled_accuracy
    FROM scored
    GROUP BY smoothing, fold
    WINDOW folds AS (PARTITION BY smoothing)
)
SELECT *, rank() OVER (ORDER BY pooled_accuracy DESC, alpha::DOUBLE DESC) = 1 AS is_best
FROM results
