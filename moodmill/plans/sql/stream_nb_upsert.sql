WITH feed AS (FROM train_feed),
${records},
${vectors}
SELECT label, feature, sum(value) AS mass, max(received_at) AS last_seen, n_docs
FROM (SELECT *, count(*) OVER (PARTITION BY label) AS n_docs FROM labelled) JOIN cells USING (text)
GROUP BY ALL
