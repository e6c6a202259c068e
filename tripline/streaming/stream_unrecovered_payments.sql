-- The failed payments without a success for the same order in the next 900 seconds.
WITH attempts AS MATERIALIZED (FROM ${topic_payments})
SELECT msg_id, order_id, arrived_at, reason
FROM attempts AS failure
WHERE reason IS NOT NULL AND NOT EXISTS (
    FROM attempts AS success
    WHERE success.reason IS NULL AND success.order_id = failure.order_id
      AND success.arrived_at BETWEEN failure.arrived_at AND failure.arrived_at + INTERVAL 900 SECOND
)
