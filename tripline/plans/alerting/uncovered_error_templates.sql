-- The templates of stored errors that no pattern rule matches.
SELECT regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS template,
       count(*) FILTER (is_missed) AS uncovered, count(*) AS errors,
       min(message) FILTER (is_missed) AS example, max(log_ts) FILTER (is_missed) AS last_ts
FROM (
    SELECT *, message NOT IN (SELECT message FROM ${stored_message_matches}) AS is_missed
    FROM all_logs WHERE upper(log_level) = 'ERROR' AND message IS NOT NULL
)
GROUP BY template
HAVING uncovered > 0
