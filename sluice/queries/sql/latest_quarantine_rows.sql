-- Latest quarantine row per (job_run_id, hashed_json).
SELECT batch_id, data, hashed_json, loaded_at, job_run_id, validation_errors, error_count, quarantined_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_run_id, hashed_json ORDER BY quarantined_at DESC) AS rn
  FROM quarantine_events
)
WHERE rn = 1
