-- The records at which their own producer's trailing count is at least 10.
WITH timed AS MATERIALIZED (
    SELECT msg_id, producer_id, arrived_at, log_level, log_ts,
           row_number() OVER (ORDER BY arrived_at, msg_id) AS place
    FROM ${topic_records} WHERE log_ts IS NOT NULL
)
SELECT timed.msg_id, timed.producer_id, timed.arrived_at, count(*) AS error_count
FROM timed
JOIN (FROM timed WHERE upper(log_level) = 'ERROR') AS earlier
  ON earlier.producer_id = timed.producer_id AND earlier.place <= timed.place
 AND earlier.log_ts >= timed.arrived_at - INTERVAL 300 SECOND
GROUP BY ALL
HAVING count(*) >= 10
