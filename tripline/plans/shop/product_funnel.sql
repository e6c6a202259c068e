-- Per product, the users who viewed, then carted, then purchased.
WITH acts AS MATERIALIZED (
    FROM ${extract_message_fields} WHERE user_id IS NOT NULL AND log_ts IS NOT NULL
), viewed AS (
    SELECT product_id, user_id, min(log_ts) AS viewed_at FROM acts WHERE action = 'viewed' GROUP BY ALL
), carted AS (
    SELECT product_id, user_id, min(log_ts) AS carted_at FROM acts JOIN viewed USING (product_id, user_id)
    WHERE action = 'added to cart' AND log_ts >= viewed_at GROUP BY ALL
), bought AS (
    SELECT product_id, user_id, min(log_ts) AS bought_at FROM acts JOIN carted USING (product_id, user_id)
    WHERE action = 'purchased' AND log_ts >= carted_at GROUP BY ALL
)
SELECT product_id, count(viewed_at) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers
FROM (SELECT DISTINCT product_id, user_id FROM acts)
LEFT JOIN viewed USING (product_id, user_id)
LEFT JOIN carted USING (product_id, user_id)
LEFT JOIN bought USING (product_id, user_id)
GROUP BY product_id
