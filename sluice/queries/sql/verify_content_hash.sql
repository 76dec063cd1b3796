-- Distinct stored rows whose hash is not exactly the payload's SHA-256.
SELECT batch_id, hashed_json, sha256(data) AS computed_hash, min(loaded_at) AS loaded_at,
       CAST(count(*) AS BIGINT) AS copies
FROM raw_events
WHERE hashed_json IS DISTINCT FROM sha256(data)
GROUP BY batch_id, data, hashed_json
