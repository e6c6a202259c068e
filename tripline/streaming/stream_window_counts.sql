-- Records that arrived within 300 seconds of their time, per five-minute window and log type.
SELECT time_bucket(INTERVAL 300 SECOND, log_ts) AS window_start, log_type, count(*) AS records,
       count(*) FILTER (upper(log_level) = 'ERROR') AS errors
FROM ${topic_records}
WHERE log_ts >= arrived_at - INTERVAL 300 SECOND
GROUP BY ALL
