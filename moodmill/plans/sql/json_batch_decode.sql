WITH feed AS (FROM train_feed),
${records}
SELECT line_id, pos, label, text FROM records
