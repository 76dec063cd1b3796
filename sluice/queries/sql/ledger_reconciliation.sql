-- Ledger runs against landed rows per batch found in either table.
WITH runs AS (
  SELECT batch_id, count(*) AS ledger_runs, count(*) FILTER (WHERE status = 'failed') AS failed_runs,
         sum(rows_requested) AS rows_requested
  FROM load_ledger GROUP BY batch_id
), landed AS (
  SELECT batch_id, count(*) AS rows_landed, count(DISTINCT (data, hashed_json)) AS distinct_landed
  FROM raw_events GROUP BY batch_id
)
SELECT coalesce(r.batch_id, l.batch_id) AS batch_id,
       CAST(coalesce(r.ledger_runs, 0) AS BIGINT) AS ledger_runs,
       CAST(coalesce(r.failed_runs, 0) AS BIGINT) AS failed_runs,
       CAST(coalesce(r.rows_requested, 0) AS BIGINT) AS rows_requested,
       CAST(coalesce(l.rows_landed, 0) AS BIGINT) AS rows_landed,
       CAST(coalesce(l.distinct_landed, 0) AS BIGINT) AS distinct_landed
FROM runs r FULL OUTER JOIN landed l ON r.batch_id = l.batch_id
