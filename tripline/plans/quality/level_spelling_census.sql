-- Each spelling of a level in the topic, and how close it is to ERROR.
SELECT log_level, count(*) AS records, count(DISTINCT producer_id) AS producers,
       CASE WHEN log_level = 'ERROR' THEN 'exact'
            WHEN upper(log_level) = 'ERROR' THEN 'folded'
            WHEN upper(trim(log_level, ' ')) = 'ERROR' THEN 'padded'
            ELSE 'none' END AS error_match
FROM ${topic_records}
GROUP BY log_level
