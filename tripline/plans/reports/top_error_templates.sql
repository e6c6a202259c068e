-- Each date's ten commonest error templates, with their counts on the date before.
WITH daily AS (
    SELECT (log_ts AT TIME ZONE 'UTC')::DATE AS log_date,
           regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS template,
           count(*) AS errors
    FROM all_logs
    WHERE upper(log_level) = 'ERROR' AND message IS NOT NULL AND log_ts IS NOT NULL
    GROUP BY ALL
)
SELECT daily.log_date,
       row_number() OVER (PARTITION BY daily.log_date ORDER BY daily.errors DESC, daily.template)::INT
           AS place,
       daily.template, daily.errors, coalesce(earlier.errors, 0) AS previous_errors
FROM daily
LEFT JOIN daily AS earlier ON earlier.template = daily.template AND earlier.log_date = daily.log_date - 1
QUALIFY place <= 10
