-- Minutes at which most rows of the last five and of the last sixty minutes are errors.
SELECT log_minute + to_minutes(age) AS window_end,
       count(*) FILTER (age <= 5) AS short_rows,
       count(*) FILTER (age <= 5 AND is_error) AS short_errors,
       count(*) AS long_rows,
       count(*) FILTER (is_error) AS long_errors
FROM (
    SELECT date_trunc('minute', log_ts) AS log_minute, upper(log_level) = 'ERROR' AS is_error,
           unnest(range(1, 61)) AS age
    FROM all_logs WHERE log_ts IS NOT NULL
)
GROUP BY window_end
HAVING short_errors >= 10 AND 2 * short_errors > short_rows AND 2 * long_errors > long_rows
