-- Each producer's lower median of logged time minus arrival time.
SELECT producer_id, count(*) AS records,
       list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_us,
       min(skew) AS min_skew_us, max(skew) AS max_skew_us,
       CASE WHEN median_skew_us > 60000000 THEN 'fast'
            WHEN median_skew_us < -60000000 THEN 'slow' ELSE 'ok' END AS clock_state
FROM (SELECT producer_id, epoch_us(log_ts) - epoch_us(arrived_at) AS skew FROM ${topic_records})
WHERE producer_id IS NOT NULL AND skew IS NOT NULL
GROUP BY producer_id
