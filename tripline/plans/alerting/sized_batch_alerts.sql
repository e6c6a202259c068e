-- The batch alert over consecutive batches of 50 records.
SELECT (place - 1) // 50 AS batch_no, arg_min(msg_id, place) AS first_msg_id, count(*) AS records,
       count(*) FILTER (log_level = 'ERROR') AS error_count, error_count >= 10 AS alert
FROM (SELECT *, row_number() OVER (ORDER BY arrived_at, msg_id) AS place FROM ${topic_records})
GROUP BY batch_no
