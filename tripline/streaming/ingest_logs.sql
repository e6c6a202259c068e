-- One log row per message.
SELECT log_level, log_type, message, log_ts FROM ${topic_records}
