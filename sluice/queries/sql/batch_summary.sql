-- One row per batch: stored rows and earliest load time, in load order.
SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count, min(loaded_at) AS loaded_at
FROM raw_events
GROUP BY batch_id
ORDER BY loaded_at, batch_id
