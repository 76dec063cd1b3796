-- The 20 windows with the most stored rows, with their share of all rows.
WITH w AS (
  SELECT strftime(time_bucket(INTERVAL 10 MINUTE, loaded_at AT TIME ZONE 'UTC', TIMESTAMP '1970-01-01'),
                  'w%Y%m%d%H%M') AS job_run_id,
         count(*) AS rows_read
  FROM raw_events GROUP BY 1
), ranked AS (
  SELECT job_run_id, CAST(rows_read AS BIGINT) AS rows_read, rows_read / sum(rows_read) OVER () AS share,
         CAST(row_number() OVER (ORDER BY rows_read DESC, job_run_id) AS INTEGER) AS rank
  FROM w
)
SELECT * FROM ranked WHERE rank <= 20
