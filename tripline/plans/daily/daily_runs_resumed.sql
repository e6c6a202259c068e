-- One run at the end of each date on which messages arrived.
WITH arrivals AS MATERIALIZED (
    SELECT date_trunc('day', arrived_at) + INTERVAL 24 HOUR AS added_at, log_ts, error_count
    FROM ${topic_records} LEFT JOIN ${counted_records} USING (msg_id, arrived_at)
), runs AS (
    SELECT added_at AS run_at, count(*) AS ingested, count(*) FILTER (error_count >= 10) AS alerts
    FROM arrivals GROUP BY ALL
), ever_stored AS (
    SELECT added_at, log_ts FROM arrivals UNION ALL SELECT TIMESTAMPTZ '-infinity', log_ts FROM all_logs
), sized AS (
    SELECT *, (SELECT count(*) FROM ever_stored
               WHERE added_at <= run_at AND (log_ts IS NULL OR log_ts >= run_at - INTERVAL 24 HOUR))
              AS rows_after
    FROM runs
)
SELECT run_at, ingested, alerts,
       coalesce(lag(rows_after) OVER (ORDER BY run_at), (SELECT count(*) FROM all_logs))
           + ingested - rows_after AS deleted,
       rows_after
FROM sized
