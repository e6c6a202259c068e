-- The records at which the alert starts firing (10 or more) or resolves (below 5).
SELECT msg_id, arrived_at, error_count, if(error_count >= 10, 'firing', 'resolved') AS new_state
FROM ${counted_records}
WHERE error_count NOT BETWEEN 5 AND 9
QUALIFY new_state != lag(new_state, 1, 'resolved') OVER (ORDER BY place)
