-- How each order's payment attempts ended.
SELECT order_id, count(reason) AS failures, count(amount) AS successes, min(log_ts) AS first_ts,
       min(log_ts) FILTER (action = 'paid') AS paid_at,
       CASE WHEN successes = 0 THEN 'unpaid'
            WHEN count(DISTINCT log_ts) FILTER (action = 'paid') > 1 THEN 'paid_twice'
            WHEN min(log_ts) FILTER (action = 'failed') <= paid_at THEN 'recovered'
            ELSE 'paid' END AS outcome
FROM ${extract_message_fields}
WHERE order_id IS NOT NULL AND log_ts IS NOT NULL
GROUP BY order_id
