-- Requests with a missing end, an empty range or bounds off the 10-minute grid.
WITH r AS (
  SELECT request_id, window_start, window_end,
         CASE WHEN window_end IS NULL THEN 'missing_end'
              WHEN window_end <= window_start THEN 'empty_range'
              WHEN epoch_us(window_start) % 600000000 <> 0 OR epoch_us(window_end) % 600000000 <> 0 THEN 'off_grid'
         END AS reason
  FROM run_requests
)
SELECT request_id, strftime(window_start AT TIME ZONE 'UTC', 'w%Y%m%d%H%M') AS job_run_id, reason
FROM r WHERE reason IS NOT NULL
