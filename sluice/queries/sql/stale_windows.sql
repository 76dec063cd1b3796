-- Windows that need restaging: never run, latest failed, or stored rows changed since the run.
WITH latest AS (
  SELECT job_run_id, rows_read AS logged_rows, status FROM (
    SELECT *, row_number() OVER (PARTITION BY job_run_id
               ORDER BY created_at DESC, run_completed_at DESC, (status = 'failed') DESC) AS rn
    FROM (SELECT DISTINCT * FROM run_log)) WHERE rn = 1
), cur AS (
  SELECT strftime(time_bucket(INTERVAL 10 MINUTE, loaded_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01'),
                  'w%Y%m%d%H%M') AS job_run_id, count(*) AS current_rows
  FROM raw_events GROUP BY 1
), both_ AS (
  SELECT coalesce(c.job_run_id, l.job_run_id) AS job_run_id, CAST(coalesce(c.current_rows, 0) AS BIGINT) AS current_rows,
         CAST(l.logged_rows AS BIGINT) AS logged_rows, l.status
  FROM cur c FULL OUTER JOIN latest l ON c.job_run_id = l.job_run_id
)
SELECT job_run_id, current_rows, logged_rows,
       CASE WHEN status IS NULL THEN 'never_run' WHEN status = 'failed' THEN 'failed' ELSE 'stale' END AS state
FROM both_
WHERE status IS NULL OR status = 'failed' OR (status = 'success' AND logged_rows <> current_rows)
