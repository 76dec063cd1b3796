-- Raw rows of [2026-03-17 02:00, 02:10) UTC.
SELECT batch_id, data, hashed_json, loaded_at
FROM raw_events
WHERE loaded_at >= TIMESTAMPTZ '2026-03-17 02:00:00+00' AND loaded_at < TIMESTAMPTZ '2026-03-17 02:10:00+00'
