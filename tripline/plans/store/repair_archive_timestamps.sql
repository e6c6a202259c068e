-- Each archive line's timestamp, typed leniently.
WITH split AS (
    SELECT DISTINCT file_name, line_no, ts_text,
           regexp_extract(ts_text,
               '^(\d{4}-\d\d?-\d\d?)[ T](\d\d?:\d\d?:\d\d?)(?:\.\d+)?(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM log_archive
), zoned AS (
    SELECT *, if(part.sign = '-', -1, 1) * (('0' || part.hours)::INT * 60 + ('0' || part.minutes)::INT)
              AS offset_minutes
    FROM split
), typed AS (
    SELECT *, CASE WHEN abs(offset_minutes) <= 1080
                   THEN try_strptime(part.day || ' ' || part.clock, '%Y-%m-%d %H:%M:%S')
                        AT TIME ZONE 'UTC' - to_minutes(offset_minutes) END AS log_ts
    FROM zoned
)
SELECT file_name, line_no,
       CASE WHEN log_ts IS NULL THEN 'invalid'
            WHEN regexp_full_match(ts_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'valid'
            ELSE 'repaired' END AS status,
       log_ts
FROM typed
