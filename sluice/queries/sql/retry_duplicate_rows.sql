-- Stored rows that occur more than once.
SELECT batch_id, data, hashed_json, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_events
GROUP BY batch_id, data, hashed_json, loaded_at
HAVING count(*) > 1
