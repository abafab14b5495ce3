SELECT poll_date, (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, count(*) AS rows, min(poll_time) AS first_poll_time, max(poll_time) AS last_poll_time
FROM state_history WHERE poll_date <> (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) GROUP BY 1, 2
