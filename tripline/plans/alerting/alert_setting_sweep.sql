-- Alerts, episodes and alerting minutes for twenty settings of the trailing alert.
WITH timed AS MATERIALIZED (
    SELECT arrived_at, log_level, log_ts, row_number() OVER (ORDER BY arrived_at, msg_id) AS place
    FROM ${topic_records} WHERE log_ts IS NOT NULL
), settings AS (
    SELECT window_seconds, unnest([5, 10, 100, 1000, 10000]) AS threshold
    FROM unnest([60, 300, 900, 3600]) AS windows(window_seconds)
), windowed AS MATERIALIZED (
    SELECT *, arrived_at - to_seconds(window_seconds) AS oldest
    FROM (SELECT place, arrived_at, unnest([60, 300, 900, 3600]) AS window_seconds FROM timed)
), counted AS (
    SELECT window_seconds, windowed.place, windowed.arrived_at, count(earlier.place) AS errors
    FROM windowed
    LEFT JOIN (SELECT * FROM timed WHERE upper(log_level) = 'ERROR') AS earlier
      ON earlier.place <= windowed.place AND earlier.log_ts >= oldest
    GROUP BY ALL
), compared AS (
    SELECT *, lag(errors, 1, 0) OVER (PARTITION BY window_seconds ORDER BY place) AS errors_before
    FROM counted
)
SELECT window_seconds, threshold,
       count(*) FILTER (errors >= threshold) AS alerts,
       count(*) FILTER (errors >= threshold AND errors_before < threshold) AS episodes,
       count(DISTINCT date_trunc('minute', arrived_at)) FILTER (errors >= threshold) AS alert_minutes
FROM settings LEFT JOIN compared USING (window_seconds)
GROUP BY ALL
