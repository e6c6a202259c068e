-- The runs of polled alerts of which none falls within a ticket. An open one covers an hour.
WITH marked AS (
    SELECT *, window_end > lag(window_end) OVER (ORDER BY window_end) + INTERVAL 1 MINUTE AS after_pause,
           EXISTS (FROM (SELECT *, coalesce(closed_at, opened_at + INTERVAL 1 HOUR) AS until FROM incidents)
                   WHERE until > opened_at AND window_end BETWEEN opened_at AND until) AS ticketed
    FROM ${pooled_alerts}
)
SELECT min(window_end) AS first_alert_at, max(window_end) AS last_alert_at, count(*) AS alerts,
       max(error_count) AS peak_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (ORDER BY window_end) AS run FROM marked)
GROUP BY run
HAVING NOT bool_or(ticketed)
