-- Stored rows and streamed records per hour and log type.
SELECT date_trunc('hour', log_ts) AS log_hour, log_type, count(*) AS row_count,
       count(*) FILTER (upper(log_level) = 'ERROR') AS errors, count(msg_id) AS streamed_rows
FROM (FROM all_logs UNION ALL BY NAME FROM ${topic_records})
WHERE log_ts IS NOT NULL
GROUP BY ALL
