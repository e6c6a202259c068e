-- The four shares by which each five-minute window of stored logs is clustered.
SELECT time_bucket(INTERVAL 300 SECOND, log_ts) AS window_start,
       count(*) FILTER (upper(log_level) = 'ERROR') / count(*) AS error_share,
       count(*) FILTER (upper(log_level) = 'WARNING') / count(*) AS warning_share,
       count(*) FILTER (log_type = 'payment') / count(*) AS payment_share,
       count(*) FILTER (log_type = 'user_activity') / count(*) AS activity_share
FROM all_logs
WHERE log_ts IS NOT NULL
GROUP BY window_start
