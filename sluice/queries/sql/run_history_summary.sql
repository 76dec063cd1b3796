-- Attempts, failures, first start, last write and current status per window.
WITH d AS (SELECT DISTINCT * FROM run_log),
r AS (
  SELECT job_run_id, status, row_number() OVER (PARTITION BY job_run_id
             ORDER BY created_at DESC, run_completed_at DESC, (status = 'failed') DESC) AS rn
  FROM d
)
SELECT d.job_run_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE d.status = 'failed') AS BIGINT) AS failures,
       min(run_started_at) AS first_started_at, max(created_at) AS last_created_at,
       any_value(r.status) AS current_status
FROM d JOIN r ON d.job_run_id = r.job_run_id AND r.rn = 1
GROUP BY d.job_run_id
