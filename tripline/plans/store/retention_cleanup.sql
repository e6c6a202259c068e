-- The stored rows that one day of retention keeps at 2025-06-09 06:00:00 UTC.
SELECT log_level, log_type, message, log_ts
FROM all_logs
WHERE log_ts IS NULL OR log_ts >= TIMESTAMPTZ '2025-06-08 06:00:00+00'
