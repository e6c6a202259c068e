-- Per hour, the trailing alerts that would not fire without errors dated over a minute ahead.
WITH counted AS MATERIALIZED (
    FROM ${counted_records} JOIN (SELECT msg_id, log_level, log_ts FROM ${topic_records}) USING (msg_id)
), phantoms AS (
    FROM counted WHERE upper(log_level) = 'ERROR' AND log_ts > arrived_at + INTERVAL 60 SECOND
), compared AS (
    SELECT counted.place, counted.arrived_at, counted.error_count, count(phantoms.place) AS phantom
    FROM counted
    LEFT JOIN phantoms
      ON phantoms.place <= counted.place AND phantoms.log_ts >= counted.arrived_at - INTERVAL 300 SECOND
    GROUP BY ALL
)
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) FILTER (error_count >= 10) AS alerts,
       count(*) FILTER (error_count >= 10 AND error_count - phantom < 10) AS phantom_alerts,
       max(phantom) AS peak_phantom_errors
FROM compared
GROUP BY arrival_hour
