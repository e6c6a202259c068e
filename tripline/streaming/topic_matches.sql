-- Each record of the topic with each pattern rule that its message matches.
SELECT * FROM ${topic_records} JOIN ${usable_pattern_rules} ON try(regexp_matches(message, rule_pattern))
