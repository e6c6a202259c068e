-- The values in each stored activity, paid or failed message.
WITH matched AS (
    SELECT log_ts,
           regexp_extract(message, '^User (\d{1,18}) (viewed|added to cart|purchased) product (\d{1,18})$',
                          ['who', 'did', 'what']) AS activity,
           regexp_extract(message, '^Successful payment for order (\d{1,18}), amount [$](\d{1,10}\.\d\d)$',
                          ['id', 'amount']) AS paid,
           regexp_extract(message, '(?s)^Payment failed for order (\d{1,18}), reason: (.+)$',
                          ['id', 'reason']) AS failed
    FROM all_logs
)
SELECT log_ts,
       CASE WHEN paid.id != '' THEN 'paid' WHEN failed.id != '' THEN 'failed' ELSE activity.did END
           AS action,
       nullif(activity.who, '')::BIGINT AS user_id,
       nullif(activity.what, '')::BIGINT AS product_id,
       nullif(paid.id || failed.id, '')::BIGINT AS order_id,
       nullif(paid.amount, '')::DECIMAL(12, 2) AS amount,
       nullif(failed.reason, '') AS reason
FROM matched
WHERE action != ''
