-- One alert per record and matching rule.
SELECT msg_id, rule_id, log_level, message, log_ts FROM ${topic_matches}
