-- The records whose level is exactly ERROR.
SELECT msg_id, log_type, message, log_ts FROM ${topic_records} WHERE log_level = 'ERROR'
