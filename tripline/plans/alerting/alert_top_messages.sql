-- The three commonest templates in the window of each polled alert.
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY template_errors DESC, template)::INT AS place,
       template, template_errors, error_count
FROM (
    SELECT window_end, regexp_replace(split_part(message, chr(10), 1), '[0-9]+', '#', 'g') AS template,
           count(*) AS template_errors
    FROM ${polled_errors} WHERE message IS NOT NULL GROUP BY ALL
)
JOIN ${polled_error_alerts} USING (window_end)
QUALIFY place <= 3
