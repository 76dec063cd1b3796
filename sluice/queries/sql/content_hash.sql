-- SHA-256 of each distinct payload.
SELECT data, sha256(data) AS content_hash
FROM (SELECT DISTINCT data FROM raw_events)
