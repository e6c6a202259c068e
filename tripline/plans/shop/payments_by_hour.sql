-- Payments per hour, with the commonest reason for failing.
WITH attempts AS (
    SELECT *, date_trunc('hour', log_ts) AS log_hour,
           count(reason) OVER (PARTITION BY date_trunc('hour', log_ts), reason) AS alike
    FROM ${extract_message_fields} WHERE order_id IS NOT NULL
)
SELECT log_hour, count(amount) AS paid, count(reason) AS failed,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid_amount,
       count(reason) / count(*) AS failure_rate,
       first(reason ORDER BY alike DESC, reason) AS top_reason
FROM attempts
GROUP BY log_hour
