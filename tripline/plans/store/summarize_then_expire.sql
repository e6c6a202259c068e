-- Hourly counts of the rows that have expired by 2025-06-09 00:30:00 UTC.
SELECT date_trunc('hour', log_ts) AS log_hour, log_level, log_type, count(*) AS row_count,
       coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes
FROM all_logs
WHERE log_ts < TIMESTAMPTZ '2025-06-08 00:30:00+00'
GROUP BY ALL
