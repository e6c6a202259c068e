-- Stored errors no older than five minutes at 2025-06-09 00:00:00 UTC.
SELECT log_level, log_type, message, log_ts
FROM all_logs
WHERE upper(log_level) = 'ERROR' AND log_ts >= TIMESTAMPTZ '2025-06-08 23:55:00+00'
