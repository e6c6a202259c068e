-- The wire record and payload of each event of a known kind.
WITH kinds(event_kind, log_level, log_type, action) AS (
    VALUES ('view', 'INFO', 'user_activity', 'viewed'),
           ('cart', 'INFO', 'user_activity', 'added to cart'),
           ('purchase', 'INFO', 'user_activity', 'purchased'),
           ('payment_ok', 'INFO', 'payment', NULL),
           ('payment_failed', 'ERROR', 'payment', NULL),
           ('server_warning', 'WARNING', 'server_error', NULL),
           ('server_error', 'ERROR', 'server_error', NULL),
           ('heartbeat', 'INFO', 'Server', NULL)
)
SELECT event_id, strftime(occurred_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS ts_text,
       log_level, log_type,
       CASE WHEN action IS NOT NULL THEN format('User {} {} product {}', user_id, action, product_id)
            WHEN event_kind = 'payment_ok'
                THEN format('Successful payment for order {}, amount ${}', order_id, amount::VARCHAR)
            WHEN event_kind = 'payment_failed'
                THEN format('Payment failed for order {}, reason: {}', order_id, detail)
            ELSE detail END AS message,
       json_object('timestamp', ts_text, 'log_level', log_level, 'log_type', log_type,
                   'message', message)::VARCHAR AS payload
FROM app_events JOIN kinds USING (event_kind)
