-- Trailing alerts at least 300 seconds after the last one sent, with the number held back.
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT msg_id, arrived_at, error_count, row_number() OVER (ORDER BY place) AS number
    FROM ${counted_records} WHERE error_count >= 10
), sent(number, sent_at) AS (
    SELECT number, arrived_at FROM alerts WHERE number = 1
    UNION ALL
    SELECT min(alerts.number), min(arrived_at)
    FROM sent JOIN alerts ON arrived_at >= sent_at + INTERVAL 300 SECOND
    HAVING count(*) > 0
)
SELECT msg_id, arrived_at, error_count,
       coalesce(lead(number) OVER (ORDER BY number) - 1, (SELECT count(*) FROM alerts)) - number
           AS suppressed
FROM sent JOIN alerts USING (number)
