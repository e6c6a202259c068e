-- The up to three records of a producer before each error that follows a non-error.
WITH ordered AS MATERIALIZED (
    SELECT *, row_number() OVER own AS place,
           coalesce(upper(lag(log_level) OVER own), '') != 'ERROR' AS was_calm
    FROM ${topic_records}
    WINDOW own AS (PARTITION BY producer_id ORDER BY arrived_at, msg_id)
)
SELECT onset.msg_id, steps_back, onset.producer_id, earlier.msg_id AS context_msg_id,
       earlier.log_level AS context_level, earlier.message AS context_message
FROM (
    SELECT *, unnest([1, 2, 3]) AS steps_back FROM ordered WHERE upper(log_level) = 'ERROR' AND was_calm
) AS onset
JOIN ordered AS earlier
  ON earlier.producer_id = onset.producer_id AND earlier.place = onset.place - steps_back
