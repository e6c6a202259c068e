-- Each failed payment with the latest server error of the 300 seconds up to it.
WITH failures AS MATERIALIZED (
    FROM ${topic_payments} WHERE reason IS NOT NULL AND log_ts IS NOT NULL
), errors AS (
    FROM ${topic_records} ANTI JOIN failures USING (msg_id)
    WHERE log_type = 'server_error' AND upper(log_level) = 'ERROR'
)
SELECT failures.msg_id, order_id, failures.log_ts, errors.msg_id AS error_msg_id,
       errors.message AS error_message, date_diff('second', errors.log_ts, failures.log_ts) AS gap_seconds
FROM failures
LEFT JOIN errors ON errors.log_ts BETWEEN failures.log_ts - INTERVAL 300 SECOND AND failures.log_ts
QUALIFY row_number() OVER (PARTITION BY failures.msg_id ORDER BY errors.log_ts DESC, errors.msg_id DESC) = 1
