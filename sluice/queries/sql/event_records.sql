-- Distinct outbox rows as records with ids 1..n in (created_at, outbox_id) order.
SELECT CAST(row_number() OVER (ORDER BY created_at, outbox_id) AS BIGINT) AS id, event_type,
       '2026-01-01T12:00:00+00:00' AS event_ts, message
FROM (SELECT DISTINCT * FROM outbox)
