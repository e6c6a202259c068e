-- The records with a trailing count of at least 10, and their alert lines.
SELECT msg_id, arrived_at, error_count,
       format('ALERT! {} ERROR logs detected in the last 5 minutes. Timestamp: {}', error_count,
              replace(strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''))
           AS alert_line
FROM ${counted_records}
WHERE error_count >= 10
