-- The messages that validation rejects, with the first reason that applies.
SELECT msg_id, producer_id,
       CASE WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'empty_payload'
            WHEN try(decode(payload)) IS NULL THEN 'bad_encoding'
            WHEN coalesce(ts_text, log_level, log_type, message) IS NULL THEN 'no_fields'
            WHEN ts_text IS NULL THEN 'missing_timestamp'
            WHEN log_ts IS NULL THEN 'bad_timestamp'
            WHEN log_level IS NULL OR log_level = '' THEN 'missing_level' END AS reason,
       coalesce(octet_length(payload), 0) AS payload_bytes
FROM ${topic_records}
WHERE reason IS NOT NULL
