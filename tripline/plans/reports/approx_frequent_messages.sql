-- The messages that make up at least a thousandth of all stored messages.
SELECT message, count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total_messages
FROM all_logs
WHERE message IS NOT NULL
GROUP BY message
QUALIFY occurrences * 1000 >= total_messages
