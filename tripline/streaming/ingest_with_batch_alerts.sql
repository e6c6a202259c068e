-- Each batch's size, exact ERROR count, status line and alert line.
SELECT batch_id, count(*) AS stored_rows, count(*) FILTER (log_level = 'ERROR') AS error_count,
       format('Batch ID: {}, ERROR count: {}', batch_id, error_count) AS status_line,
       CASE WHEN error_count >= 10 THEN format('ALERT! {} ERROR logs detected!', error_count) END
           AS alert_line
FROM ${topic_records}
GROUP BY batch_id
