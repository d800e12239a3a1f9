SELECT
    batch_no,
    coalesce(
        list_sort(list(DISTINCT feature0) FILTER (feature0 IS NOT NULL AND feature1 IS NOT NULL)),
        []
    ) AS classes,
    count(*) AS n_rows,
    count(*) FILTER (feature1 IS NULL) AS n_no_text,
    count(feature1) FILTER (feature0 IS NULL) AS n_no_label,
    count(feature1) FILTER (feature0 = 0) AS n_0,
    count(feature1) FILTER (feature0 = 4) AS n_4,
    count(feature1) FILTER (feature0 NOT IN (0, 4)) AS n_other,
    classes = [0, 4] AS as_expected
FROM train_tweets
GROUP BY batch_no
