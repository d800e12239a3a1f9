WITH feed AS (FROM test_feed),
${records},
${classified}
SELECT
    batch_no,
    classifier,
    ${metrics},
    18 AS features,
    cm00,
    cm04,
    cm40,
    cm44,
    10000::BIGINT AS batch_size
FROM (SELECT batch_no, classifier, ${confusion} FROM tested GROUP BY ALL)
