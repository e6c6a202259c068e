-- Each distinct stored message with each pattern rule that it matches.
SELECT message, rule_id
FROM (SELECT DISTINCT message FROM all_logs)
JOIN ${usable_pattern_rules} ON try(regexp_matches(message, rule_pattern))
