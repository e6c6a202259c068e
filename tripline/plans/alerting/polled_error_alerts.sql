-- The polls that see more than 10 errors.
SELECT window_end, count(*) AS error_count FROM ${polled_errors} GROUP BY ALL HAVING count(*) > 10
