-- The pattern rules whose pattern is a well-formed regular expression.
SELECT * FROM pattern_rules WHERE try(regexp_matches('', rule_pattern)) IS NOT NULL
