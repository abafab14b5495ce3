WITH chosen AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_time ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
    FROM state_history) WHERE rn_ = 1),
up AS (SELECT icao24, poll_time FROM chosen WHERE on_ground = false),
flagged AS (SELECT *, CASE WHEN poll_time - lag(poll_time) OVER (PARTITION BY icao24 ORDER BY poll_time) <= 600 THEN 0 ELSE 1 END AS new_
  FROM up),
numbered AS (SELECT *, sum(new_) OVER (PARTITION BY icao24 ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS leg_
  FROM flagged),
legrows AS (SELECT icao24, poll_time, min(poll_time) OVER (PARTITION BY icao24, leg_) AS first_seen FROM numbered),
legs AS (SELECT icao24, first_seen, max(poll_time) AS last_seen, count(*) AS n_reports FROM legrows GROUP BY icao24, first_seen),
base AS (SELECT icao24, count(*) AS reports, count(DISTINCT poll_time) AS polls, min(poll_time) AS first_poll_time,
  max(poll_time) AS last_poll_time, count(DISTINCT nullif(upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')), '')) AS callsigns FROM state_history GROUP BY icao24),
l AS (SELECT icao24, count(*) AS legs, sum(last_seen - first_seen) AS airborne_s FROM legs GROUP BY icao24)
SELECT b.icao24, reports, polls, first_poll_time, last_poll_time, CAST(coalesce(legs, 0) AS BIGINT) AS legs,
  CAST(coalesce(airborne_s, 0) AS BIGINT) AS airborne_s, callsigns FROM base b LEFT JOIN l USING (icao24)
