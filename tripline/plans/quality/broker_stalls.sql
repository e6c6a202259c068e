-- Pauses of over two minutes in the whole topic, with the records that were held up by each.
WITH stalls AS (
    SELECT lag(arrived_at) OVER (ORDER BY arrived_at) AS stalled_at, arrived_at AS resumed_at
    FROM log_topic
    QUALIFY epoch_us(resumed_at) - epoch_us(stalled_at) > 120000000
)
SELECT stalled_at, resumed_at, count(log_ts) AS held_up,
       count(*) FILTER (upper(log_level) = 'ERROR' AND arrived_at > log_ts + INTERVAL 300 SECOND)
           AS missed_errors
FROM stalls
LEFT JOIN ${topic_records}
    ON log_ts > stalled_at AND log_ts < resumed_at
   AND arrived_at BETWEEN resumed_at AND resumed_at + INTERVAL 120 SECOND
GROUP BY stalled_at, resumed_at
