-- Run id of each request's window start (minutes kept as given).
SELECT request_id, strftime(window_start AT TIME ZONE 'UTC', 'w%Y%m%d%H%M') AS job_run_id
FROM run_requests
