-- The five-minute windows of arrival in which one rule matches at least 10 records.
SELECT rule_id, window_end, count(*) AS matches
FROM (
    SELECT rule_id, date_trunc('minute', arrived_at) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
    FROM ${topic_matches}
)
GROUP BY ALL
HAVING count(*) >= 10
