-- Each user's runs of activity without a pause of over 1,800 seconds.
WITH acts AS (
    SELECT *, log_ts > lag(log_ts) OVER (PARTITION BY user_id ORDER BY log_ts) + INTERVAL 1800 SECOND
              AS after_pause
    FROM ${extract_message_fields} WHERE user_id IS NOT NULL AND log_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY log_ts) AS session_no
    FROM acts
)
SELECT user_id, min(log_ts) AS started_at, max(log_ts) AS ended_at,
       count(*) FILTER (action = 'viewed') AS views,
       count(*) FILTER (action = 'added to cart') AS carts,
       count(*) FILTER (action = 'purchased') AS purchases,
       count(DISTINCT product_id) AS products
FROM numbered
GROUP BY user_id, session_no
