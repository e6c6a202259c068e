-- Each timed stored error, once for each of the five polls that see it.
SELECT message, date_trunc('minute', log_ts) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
FROM all_logs
WHERE upper(log_level) = 'ERROR' AND log_ts IS NOT NULL
