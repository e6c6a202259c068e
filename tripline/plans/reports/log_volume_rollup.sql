-- Stored volume by date, type and level, with subtotals.
SELECT (3 - grouping(log_date) - grouping(log_type) - grouping(log_level))::INT AS depth,
       log_date, log_type, log_level, count(*) AS row_count,
       coalesce(sum(strlen(message)), 0)::BIGINT AS message_bytes
FROM (SELECT *, (log_ts AT TIME ZONE 'UTC')::DATE AS log_date FROM all_logs)
GROUP BY ROLLUP (log_date, log_type, log_level)
