-- Each type's errors per minute, scored against the 60 minutes before.
WITH counts AS (
    SELECT log_type, date_trunc('minute', log_ts) AS log_minute, count(*) AS errors
    FROM all_logs WHERE upper(log_level) = 'ERROR' AND log_ts IS NOT NULL GROUP BY ALL
), baselines AS (
    SELECT scored.log_type, scored.log_minute, scored.errors,
           avg(coalesce(counts.errors, 0)) AS baseline_mean,
           stddev_pop(coalesce(counts.errors, 0)) AS baseline_sd
    FROM (SELECT *, log_minute - to_minutes(unnest(range(1, 61))) AS earlier FROM counts) AS scored
    LEFT JOIN counts
      ON counts.log_type IS NOT DISTINCT FROM scored.log_type AND counts.log_minute = earlier
    GROUP BY ALL
)
SELECT *, (errors - baseline_mean) / greatest(baseline_sd, 1) AS score FROM baselines
