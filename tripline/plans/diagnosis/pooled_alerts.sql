-- The polls of the pooled logs that see more than 10 errors.
SELECT window_end, count(*) AS error_count
FROM (
    SELECT date_trunc('minute', log_ts) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
    FROM ${pooled_logs} WHERE upper(log_level) = 'ERROR'
)
GROUP BY window_end
HAVING count(*) > 10
