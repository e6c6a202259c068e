-- Each producer's runs of at least 10 errors without a pause of over 300 seconds.
WITH marked AS (
    SELECT producer_id, arrived_at,
           arrived_at - INTERVAL 300 SECOND
               > lag(arrived_at) OVER (PARTITION BY producer_id ORDER BY arrived_at) AS after_pause
    FROM ${topic_records} WHERE upper(log_level) = 'ERROR' AND producer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY producer_id ORDER BY arrived_at) AS burst
    FROM marked
)
SELECT producer_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS errors
FROM numbered
GROUP BY producer_id, burst
HAVING count(*) >= 10
