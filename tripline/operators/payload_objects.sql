-- Each distinct payload of the message tables that holds one JSON object, with the
-- object's keys and values, last first.
WITH payloads AS (
    SELECT payload FROM log_topic UNION SELECT payload FROM log_redelivery
    UNION SELECT payload FROM log_reads
), decoded AS (
    SELECT payload,
           decode(regexp_replace(payload::VARCHAR, '\\x(C[01]|F[5-9A-F])', '\\xEF\\xBF\\xBD', 'g')::BLOB,
                  'replace') AS text
    FROM payloads
), requoted AS (
    SELECT payload,
           CASE WHEN json_valid(text) THEN text
                WHEN json_valid(replace(text, '''', '"')) THEN replace(text, '''', '"') END AS text
    FROM decoded
)
SELECT payload,
       list_reverse(json_keys(text)) AS key_names,
       list_reverse(json_extract_string(text, '$.*')) AS key_values
FROM requoted
WHERE json_type(text) = 'OBJECT'
