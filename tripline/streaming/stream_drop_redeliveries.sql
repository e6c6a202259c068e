-- Each redelivered message once.
SELECT DISTINCT ON (msg_id) msg_id, arrived_at, log_level, log_type, message, log_ts
FROM log_redelivery LEFT JOIN ${payload_records} USING (payload)
