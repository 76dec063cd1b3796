-- Per UTC day of load: rows, payload bytes, largest payload and rows over 32 KiB.
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(octet_length(encode(data))) AS BIGINT) AS total_bytes,
       CAST(max(octet_length(encode(data))) AS BIGINT) AS max_bytes,
       CAST(count(*) FILTER (WHERE octet_length(encode(data)) > 32768) AS BIGINT) AS large_rows
FROM raw_events GROUP BY 1
