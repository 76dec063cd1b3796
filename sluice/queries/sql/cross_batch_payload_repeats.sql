-- Stored hashes found under two or more batches.
SELECT hashed_json, CAST(count(DISTINCT batch_id) AS BIGINT) AS batch_count,
       CAST(count(*) AS BIGINT) AS row_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_events
GROUP BY hashed_json
HAVING count(DISTINCT batch_id) >= 2
