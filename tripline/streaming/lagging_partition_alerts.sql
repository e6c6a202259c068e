-- The messages read after one that arrived over two minutes later, and the alerts of all others.
WITH judged AS MATERIALIZED (
    SELECT msg_id, topic_partition, arrived_at, log_level, log_ts,
           (max(arrived_at) OVER (ORDER BY read_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
               > arrived_at + INTERVAL 120 SECOND) IS TRUE AS is_late
    FROM ${read_records}
), timed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY arrived_at, msg_id) AS place
    FROM judged WHERE log_ts IS NOT NULL AND NOT is_late
)
SELECT record.msg_id, record.topic_partition, record.arrived_at, 'alert' AS outcome,
       count(*) AS error_count
FROM timed AS record
JOIN (FROM timed WHERE upper(log_level) = 'ERROR') AS earlier
  ON earlier.place <= record.place AND earlier.log_ts >= record.arrived_at - INTERVAL 300 SECOND
GROUP BY ALL
HAVING count(*) >= 10
UNION ALL
SELECT msg_id, topic_partition, arrived_at, 'late', NULL FROM judged WHERE is_late
