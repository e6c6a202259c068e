-- Records, errors and failed orders during each closed ticket, and errors in as long before.
WITH tickets AS (
    SELECT *, make_timestamptz(2 * epoch_us(opened_at) - epoch_us(closed_at)) AS since
    FROM incidents WHERE closed_at > opened_at
), logs AS (
    SELECT log_ts, upper(log_level) = 'ERROR' AS is_error,
           nullif(regexp_extract(message, '(?s)^Payment failed for order (\d{1,18}), reason: .', 1), '')::BIGINT
               AS order_id
    FROM ${pooled_logs}
)
SELECT incident_id, count(*) FILTER (log_ts >= opened_at) AS records,
       count(*) FILTER (log_ts >= opened_at AND is_error) AS errors,
       count(DISTINCT order_id) FILTER (log_ts >= opened_at) AS failed_orders,
       count(*) FILTER (log_ts < opened_at AND is_error) AS errors_before
FROM tickets LEFT JOIN logs ON log_ts >= since AND log_ts < closed_at
GROUP BY incident_id
