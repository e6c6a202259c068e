-- Each minute in which messages arrived, with the truth that the incident models try to predict.
SELECT *,
       EXISTS (FROM incidents WHERE opened_at <= arrival_minute AND arrival_minute < closed_at)
           AS in_incident,
       EXISTS (FROM incidents
               WHERE opened_at > arrival_minute AND opened_at <= arrival_minute + INTERVAL 900 SECOND)
           AS incident_ahead
FROM (
    SELECT date_trunc('minute', arrived_at) AS arrival_minute, count(*) AS records
    FROM log_topic GROUP BY arrival_minute
)
