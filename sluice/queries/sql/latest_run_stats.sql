-- Latest statistics row per window; ties go to the later completion, then to 'failed'.
WITH d AS (SELECT DISTINCT * FROM run_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY job_run_id
             ORDER BY created_at DESC, run_completed_at DESC, (status = 'failed') DESC) AS rn
  FROM d
)
SELECT job_run_id, source_table, window_start, window_end, run_started_at, run_completed_at, latency_seconds,
       rows_read, rows_written_staging, rows_quarantined, unexpected_columns, status, error_message, created_at
FROM r WHERE rn = 1
