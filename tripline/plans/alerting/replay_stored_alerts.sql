-- Stored times with at least 10 errors in the 300 seconds up to them.
SELECT times.log_ts, row_count, count(*) AS error_count
FROM (SELECT log_ts, count(*) AS row_count FROM all_logs GROUP BY log_ts) AS times
JOIN (SELECT log_ts FROM all_logs WHERE upper(log_level) = 'ERROR') AS errors
  ON errors.log_ts BETWEEN times.log_ts - INTERVAL 300 SECOND AND times.log_ts
GROUP BY ALL
HAVING count(*) >= 10
