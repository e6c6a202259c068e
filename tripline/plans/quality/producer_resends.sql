-- Per producer, the messages that repeat one of its earlier payloads.
SELECT producer_id, count(*) AS records, count(*) FILTER (copy_no > 1) AS resent,
       count(*) FILTER (copy_no > 1 AND upper(log_level) = 'ERROR'
                        AND log_ts >= arrived_at - INTERVAL 300 SECOND) AS resent_errors,
       max(copy_no) AS max_copies
FROM (
    SELECT *, row_number() OVER (PARTITION BY producer_id, payload ORDER BY arrived_at) AS copy_no
    FROM ${topic_records} WHERE payload IS NOT NULL
)
GROUP BY producer_id
