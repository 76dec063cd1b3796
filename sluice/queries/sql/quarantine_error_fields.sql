-- Stored quarantine errors of the latest rows by type and location.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY job_run_id, hashed_json ORDER BY quarantined_at DESC) AS rn
    FROM quarantine_events) WHERE rn = 1
), errs AS (
  SELECT DISTINCT job_run_id, hashed_json, e.type AS error_type, coalesce(array_to_string(e.loc, '.'), '') AS loc
  FROM latest, unnest(from_json(validation_errors, '[{"type":"VARCHAR","loc":["VARCHAR"],"msg":"VARCHAR"}]')) AS t(e)
)
SELECT error_type, loc, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT job_run_id) AS BIGINT) AS windows
FROM errs GROUP BY 1, 2
