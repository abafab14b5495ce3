WITH wanted AS (SELECT nullif(upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')), '') AS cs FROM state_history WHERE nullif(upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')), '') IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT icao24, min(poll_time) AS first_poll_time, max(poll_time) AS last_poll_time, count(DISTINCT poll_time) AS polls
FROM state_history WHERE nullif(upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')), '') = (SELECT cs FROM wanted) GROUP BY icao24
