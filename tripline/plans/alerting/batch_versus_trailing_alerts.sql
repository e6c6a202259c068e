-- Per batch, which of the batch alert and the trailing alert fire.
WITH batches AS (
    SELECT batch_id, count(*) FILTER (log_level = 'ERROR') AS batch_errors,
           count(*) FILTER (error_count >= 10) AS trailing_alerts
    FROM ${topic_records} LEFT JOIN ${counted_records} USING (msg_id, batch_id)
    GROUP BY batch_id
)
SELECT *, CASE WHEN batch_errors >= 10 THEN if(trailing_alerts > 0, 'both', 'batch_only')
               ELSE if(trailing_alerts > 0, 'trailing_only', 'neither') END AS verdict
FROM batches
