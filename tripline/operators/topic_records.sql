-- Every message of the topic with its record.
SELECT * FROM log_topic LEFT JOIN ${payload_records} USING (payload)
