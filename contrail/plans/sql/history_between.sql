SELECT * FROM state_history
WHERE poll_time BETWEEN (SELECT min(poll_time) FROM state_history) AND (SELECT max(poll_time) FROM state_history)
