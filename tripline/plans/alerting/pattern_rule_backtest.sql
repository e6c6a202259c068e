-- What each pattern rule matches in stored history.
WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY message) AS rules FROM ${stored_message_matches}
)
SELECT rule_id, rule_id IN (SELECT rule_id FROM ${usable_pattern_rules}) AS usable,
       count(message) AS matches,
       count(*) FILTER (upper(log_level) = 'ERROR') AS error_matches,
       count(*) FILTER (rules = 1) AS sole_matches,
       min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM pattern_rules LEFT JOIN (FROM hits JOIN all_logs USING (message)) USING (rule_id)
GROUP BY rule_id
