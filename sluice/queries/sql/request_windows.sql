-- Distinct aligned windows that valid requests cover, with demand per window.
WITH valid AS (
  SELECT * FROM run_requests
  WHERE window_end IS NOT NULL AND window_end > window_start
    AND epoch_us(window_start) % 600000000 = 0 AND epoch_us(window_end) % 600000000 = 0
), covered AS (
  SELECT unnest(generate_series(window_start AT TIME ZONE 'UTC', (window_end AT TIME ZONE 'UTC') - INTERVAL 10 MINUTE,
                                INTERVAL 10 MINUTE)) AS ws, requested_at
  FROM valid
)
SELECT strftime(ws, 'w%Y%m%d%H%M') AS job_run_id, timezone('UTC', ws) AS window_start,
       timezone('UTC', ws + INTERVAL 10 MINUTE) AS window_end,
       CAST(count(*) AS BIGINT) AS request_count, max(requested_at) AS last_requested_at
FROM covered GROUP BY ws
