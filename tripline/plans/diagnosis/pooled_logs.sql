-- The timed stored rows and topic records.
SELECT log_level, message, log_ts
FROM (FROM all_logs UNION ALL BY NAME FROM ${topic_records})
WHERE log_ts IS NOT NULL
