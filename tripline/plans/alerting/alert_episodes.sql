-- Unbroken runs of records with a trailing count of at least 10.
WITH counted AS MATERIALIZED (FROM ${counted_records}), runs AS (
    SELECT *, place - row_number() OVER (ORDER BY place) AS run FROM counted WHERE error_count >= 10
), episodes AS (
    SELECT arg_min(msg_id, place) AS first_msg_id, min(arrived_at) AS started_at,
           max(arrived_at) AS last_alert_at, count(*) AS alerts, max(error_count) AS peak_count,
           max(place) + 1 AS place
    FROM runs GROUP BY run
)
SELECT first_msg_id, started_at, last_alert_at, arrived_at AS resolved_at, alerts, peak_count
FROM episodes LEFT JOIN counted USING (place)
