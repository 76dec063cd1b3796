-- Per window: stored rows from loads committed at or after the window's end.
WITH per_batch AS (
  SELECT strftime(time_bucket(INTERVAL 10 MINUTE, loaded_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01'),
                  'w%Y%m%d%H%M') AS job_run_id, batch_id, count(*) AS rows
  FROM raw_events GROUP BY 1, 2
), late AS (
  SELECT batch_id, strftime(ws, 'w%Y%m%d%H%M') AS job_run_id, count(*) AS loads,
         max((epoch_us(committed) - epoch_us(ws + INTERVAL 10 MINUTE)) / 1e6) AS lateness
  FROM (
    SELECT batch_id, time_bucket(INTERVAL 10 MINUTE, loaded_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01') AS ws,
           committed_at AT TIME ZONE 'UTC' AS committed
    FROM load_ledger WHERE status = 'committed')
  WHERE committed >= ws + INTERVAL 10 MINUTE
  GROUP BY 1, 2
)
SELECT p.job_run_id, CAST(sum(p.rows) AS BIGINT) AS late_rows, CAST(sum(l.loads) AS BIGINT) AS late_loads,
       max(l.lateness) AS max_lateness_seconds
FROM per_batch p JOIN late l ON p.batch_id = l.batch_id AND p.job_run_id = l.job_run_id
GROUP BY p.job_run_id
