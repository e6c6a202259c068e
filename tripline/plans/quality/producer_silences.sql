-- Pauses of over an hour between a producer's messages, or after its last.
WITH pauses AS (
    SELECT producer_id, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY producer_id ORDER BY arrived_at) AS resumed_at
    FROM (SELECT DISTINCT producer_id, arrived_at FROM log_topic WHERE producer_id IS NOT NULL)
), measured AS (
    SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(arrived_at) FROM log_topic)))
              - epoch_us(silent_from) AS silence_us
    FROM pauses
)
SELECT * FROM measured WHERE silence_us > 3600000000
