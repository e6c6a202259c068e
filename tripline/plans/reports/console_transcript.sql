-- The lines of the alerter, the processor and the publisher, numbered in the order of printing.
WITH lines AS (
    SELECT 'alerter' AS program, place, generate_subscripts(printed, 1) AS part,
           unnest(printed) AS line, NULL::VARCHAR AS record_text
    FROM (
        SELECT place, [alert_line, 'Total ERROR logs in the last 5 minutes: ' || counted.error_count] AS printed
        FROM ${counted_records} AS counted LEFT JOIN ${trailing_alert_monitor} USING (msg_id)
    )
    UNION ALL
    SELECT 'processor', batch_id, unnest([1, 2]), unnest([status_line, alert_line]), NULL
    FROM ${ingest_with_batch_alerts}
    UNION ALL
    SELECT 'publisher', row_number() OVER (ORDER BY occurred_at, event_id), 1, 'Produced:', payload
    FROM ${publish_app_events} JOIN app_events USING (event_id)
)
SELECT program, row_number() OVER (PARTITION BY program ORDER BY place, part) AS line_no, line, record_text
FROM lines
WHERE line IS NOT NULL
