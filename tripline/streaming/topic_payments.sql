-- The topic's paid and failed records; only failed ones have a reason.
SELECT *, regexp_extract(message, '\d+')::BIGINT AS order_id,
       nullif(regexp_extract(message, '(?s)^Payment failed .*?, reason: (.+)$', 1), '') AS reason
FROM ${topic_records}
WHERE regexp_full_match(message, 'Successful payment for order \d{1,18}, amount [$]\d{1,10}\.\d\d')
   OR regexp_full_match(message, '(?s)Payment failed for order \d{1,18}, reason: .+')
