-- Runs of missing offsets in each partition, and how many were redelivered.
WITH gaps AS (
    SELECT topic_partition, msg_offset + 1 AS first_missing,
           lead(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) - 1 AS last_missing
    FROM log_topic
    QUALIFY last_missing >= first_missing
)
SELECT gaps.*, last_missing - first_missing + 1 AS missing, count(DISTINCT msg_offset) AS recovered
FROM gaps
LEFT JOIN log_redelivery AS again
  ON again.topic_partition = gaps.topic_partition AND msg_offset BETWEEN first_missing AND last_missing
GROUP BY ALL
