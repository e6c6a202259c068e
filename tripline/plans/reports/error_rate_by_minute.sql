-- Rows, warnings and errors in every minute of each date that has rows.
WITH minutes AS (
    SELECT midnight + to_minutes(unnest(range(1440))) AS log_minute
    FROM (SELECT DISTINCT date_trunc('day', log_ts) AS midnight FROM all_logs WHERE log_ts IS NOT NULL)
)
SELECT log_minute, count(log_ts) AS row_count,
       count(*) FILTER (upper(log_level) = 'WARNING') AS warnings,
       count(*) FILTER (upper(log_level) = 'ERROR') AS errors,
       errors / nullif(row_count, 0) AS error_share
FROM minutes LEFT JOIN all_logs ON date_trunc('minute', log_ts) = log_minute
GROUP BY log_minute
