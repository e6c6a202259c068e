-- One record per message of the topic or its redeliveries.
WITH messages AS (
    SELECT msg_id, payload, false AS recovered FROM log_topic
    UNION
    SELECT msg_id, payload, true FROM log_redelivery ANTI JOIN log_topic USING (msg_id)
)
SELECT msg_id, log_level, log_type, message, log_ts, recovered, coalesce(copies, 0) AS redeliveries
FROM messages
LEFT JOIN ${payload_records} USING (payload)
LEFT JOIN (SELECT msg_id, count(*) AS copies FROM log_redelivery GROUP BY msg_id) USING (msg_id)
