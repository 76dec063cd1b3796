-- Delay from each window's end to its first successful staging, and attempts before it.
WITH runs AS (SELECT DISTINCT * FROM run_log),
firsts AS (
  SELECT job_run_id, max(window_end) AS window_end,
         arg_min(run_completed_at, (created_at, run_completed_at)) AS first_success_at,
         min(created_at) AS first_created, max(run_completed_at) AS latest_success_at
  FROM runs WHERE status = 'success' GROUP BY job_run_id
)
SELECT f.job_run_id, f.window_end, f.first_success_at, f.latest_success_at,
       (epoch_us(f.first_success_at) - epoch_us(f.window_end)) / 1e6 AS seconds_to_first_success,
       CAST((SELECT count(*) FROM runs r WHERE r.job_run_id = f.job_run_id AND r.created_at < f.first_created) AS BIGINT)
         AS attempts_before_success
FROM firsts f
