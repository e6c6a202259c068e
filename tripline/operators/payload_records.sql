-- The record in each distinct payload that holds one.
SELECT *,
       CASE WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS log_ts
FROM (
    SELECT payload,
           key_values[list_position(key_names, 'timestamp')] AS ts_text,
           key_values[list_position(key_names, 'log_level')] AS log_level,
           key_values[list_position(key_names, 'log_type')] AS log_type,
           key_values[list_position(key_names, 'message')] AS message
    FROM ${payload_objects}
)
