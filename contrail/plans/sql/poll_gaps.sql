WITH p AS (SELECT DISTINCT poll_time FROM state_history),
q AS (SELECT lag(poll_time) OVER (ORDER BY poll_time) AS prev_poll_time, poll_time AS next_poll_time FROM p)
SELECT prev_poll_time, next_poll_time, next_poll_time - prev_poll_time AS gap_s,
  CAST(floor((next_poll_time - prev_poll_time) / 300.0 + 0.5) AS BIGINT) - 1 AS missing_polls
FROM q WHERE prev_poll_time IS NOT NULL AND next_poll_time - prev_poll_time > 450
