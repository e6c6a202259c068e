-- The first error of each template that no stored row has.
SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS template,
       msg_id, arrived_at, producer_id, message
FROM ${topic_records}
WHERE upper(log_level) = 'ERROR' AND message IS NOT NULL
  AND template NOT IN (SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g')
                       FROM all_logs WHERE message IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY template ORDER BY arrived_at, msg_id) = 1
