-- The trailing error count and status line at every timed record.
SELECT msg_id, arrived_at, error_count,
       'Total ERROR logs in the last 5 minutes: ' || error_count AS status_line
FROM ${counted_records}
