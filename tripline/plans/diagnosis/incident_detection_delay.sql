-- The polled alerts within each closed ticket.
SELECT incident_id, count(window_end) AS alerts, min(window_end) AS first_alert_at,
       (epoch_us(first_alert_at) - epoch_us(opened_at)) // 1000000 AS delay_seconds
FROM incidents LEFT JOIN ${pooled_alerts} ON window_end BETWEEN opened_at AND closed_at
WHERE closed_at > opened_at
GROUP BY incident_id, opened_at
