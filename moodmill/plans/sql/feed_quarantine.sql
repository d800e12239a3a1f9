WITH feed AS (FROM train_feed),
${rejects}
SELECT line_id, pos, received_at, fault AS reason FROM rejects
