-- The manifest of the stored logs by date, less the number of files.
SELECT (log_ts AT TIME ZONE 'UTC')::DATE AS log_date, count(*) AS row_count,
       coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes,
       min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM all_logs
GROUP BY log_date
