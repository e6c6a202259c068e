-- Each partition's maximal stretches of time with a message unread two minutes after its arrival.
WITH overdue AS (
    SELECT *, arrived_at + INTERVAL 120 SECOND AS since
    FROM ${read_records} WHERE read_at > since
), marked AS (
    SELECT *, since > max(read_at) OVER (PARTITION BY topic_partition ORDER BY since, msg_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS begins,
           (SELECT count(*) FROM overdue AS other
            WHERE other.topic_partition = own.topic_partition
              AND other.since <= own.since AND own.since < other.read_at) AS backlog
    FROM overdue AS own
)
SELECT topic_partition, min(since) AS started_at, max(read_at) AS caught_up_at, count(*) AS messages,
       max(backlog) AS peak_overdue, max(epoch_us(read_at) - epoch_us(arrived_at)) AS max_wait_us,
       count(*) FILTER (upper(log_level) = 'ERROR' AND log_ts >= arrived_at - INTERVAL 300 SECOND
                        AND log_ts < read_at - INTERVAL 300 SECOND) AS missed_errors
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY topic_partition ORDER BY since) AS episode
      FROM marked)
GROUP BY topic_partition, episode
