-- The records at which each usable threshold rule is met.
WITH matches AS MATERIALIZED (
    SELECT rule_id, threshold, msg_id, arrived_at, log_ts,
           arrived_at - to_seconds(window_seconds) AS oldest,
           row_number() OVER (PARTITION BY rule_id ORDER BY arrived_at, msg_id) AS place
    FROM ${topic_records} AS record
    JOIN threshold_rules AS rule
      ON upper(rule.log_level) = upper(record.log_level)
     AND (rule.log_type IS NULL OR rule.log_type = record.log_type)
    WHERE window_seconds > 0 AND threshold > 0 AND log_ts IS NOT NULL
)
SELECT matches.rule_id, matches.msg_id, matches.arrived_at, count(*) AS match_count
FROM matches
JOIN matches AS earlier
  ON earlier.rule_id = matches.rule_id AND earlier.place <= matches.place
 AND earlier.log_ts >= matches.oldest
GROUP BY ALL
HAVING count(*) >= min(matches.threshold)
