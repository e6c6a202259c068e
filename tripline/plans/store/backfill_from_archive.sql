-- The records of which the archive holds more copies than the store.
WITH archived AS (
    SELECT log_level, log_type, message,
           try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS log_ts
    FROM (SELECT DISTINCT * FROM log_archive)
    WHERE regexp_full_match(ts_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND log_ts IS NOT NULL
), lacking AS (
    SELECT *, count(*) AS added FROM (FROM archived EXCEPT ALL FROM all_logs) GROUP BY ALL
)
SELECT log_level, log_type, message, log_ts,
       (SELECT count(*) FROM all_logs AS held
        WHERE held.log_ts = lacking.log_ts
          AND held.log_level IS NOT DISTINCT FROM lacking.log_level
          AND held.log_type IS NOT DISTINCT FROM lacking.log_type
          AND held.message IS NOT DISTINCT FROM lacking.message) AS stored_before,
       added
FROM lacking
