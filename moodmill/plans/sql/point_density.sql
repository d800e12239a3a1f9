WITH log AS (FROM point_log),
${log_fields}
SELECT
    file_id,
    integers[1] AS batch_no,
    floor(16 * decimals[2])::BIGINT AS cell_x,
    floor(16 * decimals[3])::BIGINT AS cell_y,
    count(*) AS n_points,
    count(*) FILTER (fields[5] = '1') AS n_cluster_1,
    count(*) FILTER (fields[6] = '1') AS n_label_1,
    count(*) FILTER (fields[5] = fields[6]) AS n_matching,
    min(decimals[4]) AS min_pca3,
    max(decimals[4]) AS max_pca3
FROM split_lines
WHERE len(fields) = 6
    AND integers[1] > 0
    AND isfinite(decimals[2]) AND isfinite(decimals[3]) AND isfinite(decimals[4])
    AND fields[5] IN ('0', '1') AND fields[6] IN ('0', '1')
GROUP BY ALL
