-- Committed loads whose commit came at or after their window closed.
WITH l AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, loaded_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AS ws
  FROM load_ledger WHERE status = 'committed'
)
SELECT load_id, batch_id, strftime(ws, 'w%Y%m%d%H%M') AS job_run_id, loaded_at, committed_at,
       (epoch_us(committed_at AT TIME ZONE 'UTC') - epoch_us(ws + INTERVAL 10 MINUTE)) / 1e6 AS lateness_seconds
FROM l
WHERE committed_at AT TIME ZONE 'UTC' >= ws + INTERVAL 10 MINUTE
