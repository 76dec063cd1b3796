-- The first ten rows in (loaded_at, batch_id, hashed_json, data) order.
SELECT batch_id, data, hashed_json, loaded_at
FROM raw_events
ORDER BY loaded_at, batch_id, hashed_json, data
LIMIT 10
