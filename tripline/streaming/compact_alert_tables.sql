-- The trailing and the pattern alerts that are at most a day old at the last upkeep.
FROM (
    SELECT 'trailing' AS alert_table, msg_id, NULL::VARCHAR AS rule_id, arrived_at, error_count
    FROM ${trailing_alert_monitor}
    UNION ALL
    SELECT 'pattern', msg_id, rule_id, arrived_at, NULL FROM ${topic_matches}
)
WHERE arrived_at >= TIMESTAMPTZ '2025-06-11 06:00:00+00'
