-- Per closed ticket, the three error templates that rose most against the equally long time before.
WITH tickets AS (
    SELECT *, make_timestamptz(2 * epoch_us(opened_at) - epoch_us(closed_at)) AS since
    FROM incidents WHERE closed_at > opened_at
), counts AS (
    SELECT incident_id,
           regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS template,
           count(*) FILTER (log_ts >= opened_at) AS errors,
           count(*) FILTER (log_ts < opened_at) AS errors_before
    FROM tickets JOIN ${pooled_logs} ON log_ts >= since AND log_ts < closed_at
    WHERE upper(log_level) = 'ERROR' AND message IS NOT NULL
    GROUP BY ALL
)
SELECT incident_id,
       row_number() OVER (PARTITION BY incident_id ORDER BY errors_before - errors, template)::INT
           AS place,
       template, errors, errors_before
FROM counts
WHERE errors > errors_before
QUALIFY place <= 3
