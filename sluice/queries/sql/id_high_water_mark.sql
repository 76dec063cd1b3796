-- Greatest last_id of committed runs, 0 without any.
SELECT CAST(coalesce(max(last_id), 0) AS BIGINT) AS high_water_mark
FROM load_ledger WHERE status = 'committed'
