-- Every message that the consumer read, with its record.
SELECT * FROM log_reads LEFT JOIN ${payload_records} USING (payload)
