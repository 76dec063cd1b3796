-- Failed attempts and distinct windows per UTC day and stage label.
SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS day, error_message AS label,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(DISTINCT job_run_id) AS BIGINT) AS windows
FROM (SELECT DISTINCT * FROM run_log)
WHERE status = 'failed'
GROUP BY 1, 2
