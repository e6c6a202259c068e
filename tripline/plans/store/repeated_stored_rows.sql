-- The hours that hold equal stored rows.
SELECT date_trunc('hour', log_ts) AS log_hour, count(*) AS row_count,
       count(*) FILTER (copy_no = 1) AS distinct_rows, max(copy_no) AS max_copies,
       count(*) FILTER (copy_no > 1 AND upper(log_level) = 'ERROR') AS surplus_errors
FROM (
    SELECT *, row_number() OVER (PARTITION BY log_level, log_type, message, log_ts) AS copy_no
    FROM all_logs
)
GROUP BY log_hour
HAVING max_copies > 1
