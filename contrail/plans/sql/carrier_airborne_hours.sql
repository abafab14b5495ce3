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
lr AS (SELECT r.icao24, r.poll_time, r.first_seen, c.callsign, c.latitude, c.longitude, c.baro_altitude, c.velocity, c.vertical_rate
  FROM legrows r JOIN chosen c USING (icao24, poll_time)),
starts AS (SELECT l.icao24, l.first_seen, l.last_seen, s.callsign FROM legs l JOIN lr s ON s.icao24 = l.icao24 AND s.poll_time = l.first_seen)
SELECT (DATE '1970-01-01' + CAST(floor(s.first_seen / 86400) AS INTEGER)) AS utc_date, CASE WHEN nullif(upper(regexp_replace(s.callsign, '^\s+|\s+$', '', 'g')), '') IS NULL THEN 'Unknown' WHEN k.carrier IS NOT NULL THEN k.carrier WHEN regexp_matches(nullif(upper(regexp_replace(s.callsign, '^\s+|\s+$', '', 'g')), ''), '^N[0-9]') THEN 'General Aviation' ELSE 'Other' END AS carrier, count(*) AS legs,
  sum(s.last_seen - s.first_seen) / 3600.0 AS airborne_hours FROM starts s LEFT JOIN carriers k ON k.prefix = substr(nullif(upper(regexp_replace(s.callsign, '^\s+|\s+$', '', 'g')), ''), 1, 3) GROUP BY 1, 2
