WITH feed AS (FROM test_feed),
${rejects},
sizes AS (
    SELECT batch_no, count(*) AS n_lines, sum(len(members)) AS n_records FROM lines GROUP BY ALL
)
SELECT
    batch_no,
    fault,
    count(*) AS n_skipped,
    n_skipped / any_value(if(pos < 0, n_lines, n_records)) AS share
FROM rejects JOIN sizes USING (batch_no)
GROUP BY batch_no, fault
