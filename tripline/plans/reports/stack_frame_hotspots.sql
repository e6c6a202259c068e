-- The functions in the stack traces of stored errors.
WITH traces AS (
    SELECT log_ts,
           [regexp_extract(line, '^[ \t]+at ([^ \t\r(]+)', 1)
            FOR line IN string_split(message, chr(10))[2:]
            IF regexp_matches(line, '^[ \t]+at [^ \t\r(]')] AS frames
    FROM all_logs WHERE upper(log_level) = 'ERROR'
)
SELECT frame, count(*) AS traces, count(*) FILTER (frame = top) AS raised_here,
       min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM (SELECT log_ts, frames[1] AS top, unnest(list_distinct(frames)) AS frame FROM traces)
GROUP BY frame
