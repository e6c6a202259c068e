-- Every timed record with its place in arrival order and its five-minute trailing error count.
WITH timed AS MATERIALIZED (
    SELECT msg_id, arrived_at, batch_id, log_level, log_ts,
           row_number() OVER (ORDER BY arrived_at, msg_id) AS place
    FROM ${topic_records}
    WHERE log_ts IS NOT NULL
)
SELECT record.place, record.msg_id, record.arrived_at, record.batch_id,
       count(earlier.place) AS error_count
FROM timed AS record
LEFT JOIN (SELECT * FROM timed WHERE upper(log_level) = 'ERROR') AS earlier
  ON earlier.place <= record.place AND earlier.log_ts >= record.arrived_at - INTERVAL 300 SECOND
GROUP BY ALL
