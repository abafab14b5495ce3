WITH d AS (SELECT DISTINCT time, states FROM poll_responses)
SELECT time AS poll_time, CAST(sum(coalesce(len(states), 0)) AS BIGINT) AS aircraft_count FROM d GROUP BY time
