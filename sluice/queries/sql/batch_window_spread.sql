-- Batches whose stored rows fall into more than one window.
WITH tagged AS (
  SELECT batch_id, strftime(time_bucket(INTERVAL 10 MINUTE, loaded_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01'),
                            'w%Y%m%d%H%M') AS job_run_id
  FROM raw_events
)
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT job_run_id) AS BIGINT) AS windows,
       min(job_run_id) AS first_window, max(job_run_id) AS last_window
FROM tagged GROUP BY batch_id HAVING count(DISTINCT job_run_id) > 1
