-- From `log`: the lines whose first nine fields are a valid batch, classifier and metrics.
${log_fields},
metric_lines AS (
    SELECT
        file_id,
        line_no,
        integers[1] AS batch_no,
        fields[2] AS classifier,
        decimals[3] AS accuracy,
        decimals[4] AS recall_0,
        decimals[5] AS recall_4,
        decimals[6] AS precision_0,
        decimals[7] AS precision_4,
        decimals[8] AS f1_0,
        decimals[9] AS f1_4,
        integers[10:] AS rest
    FROM split_lines
    WHERE integers[1] > 0
        AND fields[2] IN ('NB', 'SGD', 'PA')
        AND len(list_filter(
            range(3, 10), lambda i: decimals[i] BETWEEN 0 AND 1 OR (i >= 8 AND fields[i] = 'nan')
        )) = 7
)
