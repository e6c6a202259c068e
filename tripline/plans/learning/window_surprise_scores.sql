-- The mean negative log-probability of the templates in each five minutes of arrivals.
WITH known AS MATERIALIZED (
    SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS template,
           count(*) AS seen
    FROM all_logs WHERE message IS NOT NULL GROUP BY ALL
)
SELECT time_bucket(INTERVAL 300 SECOND, arrived_at) AS window_start, count(*) AS messages,
       count(*) - count(seen) AS unseen,
       avg(-ln((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM known)))
           AS surprise
FROM ${topic_records}
LEFT JOIN known ON template = regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g')
WHERE message IS NOT NULL
GROUP BY window_start
