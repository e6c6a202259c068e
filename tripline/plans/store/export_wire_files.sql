-- Every stored row as a wire record.
SELECT strftime(log_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS ts_text, log_level, log_type, message
FROM all_logs
