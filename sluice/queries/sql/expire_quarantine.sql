-- Per quarantine partition: last write, expiry 14 days later and whether expired at 2026-04-10 00:00 UTC.
SELECT job_run_id, max(quarantined_at) AS last_quarantined_at,
       max(quarantined_at) + INTERVAL 14 DAY AS expires_at,
       TIMESTAMPTZ '2026-04-10 00:00:00+00' >= max(quarantined_at) + INTERVAL 14 DAY AS expired
FROM quarantine_events GROUP BY job_run_id
