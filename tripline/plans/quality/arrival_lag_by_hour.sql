-- Each hour's records by how late they arrived.
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS records,
       count(*) FILTER (lag_us IS NULL) AS untimed,
       count(*) FILTER (lag_us < 0) AS future_dated,
       count(*) FILTER (lag_us BETWEEN 0 AND 300000000) AS in_time,
       count(*) FILTER (lag_us > 300000000) AS too_late,
       count(*) FILTER (lag_us > 300000000 AND upper(log_level) = 'ERROR') AS missed_errors,
       max(lag_us) AS max_lag_us
FROM (SELECT *, epoch_us(arrived_at) - epoch_us(log_ts) AS lag_us FROM ${topic_records})
GROUP BY arrival_hour
