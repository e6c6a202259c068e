-- Each top-level key of the topic's JSON objects.
SELECT key_name, count(*) AS messages, count(DISTINCT producer_id) AS producers,
       min(arrived_at) AS first_seen_at, max(arrived_at) AS last_seen_at,
       key_name IN ('timestamp', 'log_level', 'log_type', 'message') AS in_schema
FROM (
    SELECT producer_id, arrived_at, unnest(list_distinct(key_names)) AS key_name
    FROM log_topic JOIN ${payload_objects} USING (payload)
)
GROUP BY key_name
