-- What the daily chain does to each log level, with now at 2025-06-13 00:30:00 UTC.
WITH published AS MATERIALIZED (
    SELECT log_level, occurred_at, date_trunc('second', occurred_at) AS log_ts,
           row_number() OVER (ORDER BY occurred_at, event_id) AS place
    FROM ${publish_app_events} JOIN app_events USING (event_id)
), judged AS (
    SELECT published.log_level, published.log_ts, count(earlier.place) >= 10 AS alerted
    FROM published
    LEFT JOIN (FROM published WHERE log_level = 'ERROR') AS earlier
      ON earlier.place <= published.place
     AND earlier.log_ts >= published.occurred_at - INTERVAL 300 SECOND
    GROUP BY published.place, published.log_level, published.log_ts
)
SELECT log_level, count(*) - count(alerted) AS rows_before, count(alerted) AS ingested,
       count(*) FILTER (alerted) AS alerts,
       count(*) FILTER (log_ts < TIMESTAMPTZ '2025-06-12 00:30:00+00') AS deleted,
       count(*) - deleted AS rows_after
FROM (FROM judged UNION ALL SELECT log_level, log_ts, NULL FROM all_logs)
GROUP BY log_level
