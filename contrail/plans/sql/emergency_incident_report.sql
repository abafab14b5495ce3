WITH chosen AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_time ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
    FROM state_history) WHERE rn_ = 1),
f AS (SELECT icao24, poll_time, squawk, callsign, latitude, longitude, on_ground,
  CASE WHEN lag(squawk) OVER w IS NOT DISTINCT FROM squawk AND poll_time - lag(poll_time) OVER w <= 600 THEN 0 ELSE 1 END AS start_
  FROM chosen WINDOW w AS (PARTITION BY icao24 ORDER BY poll_time)),
r AS (SELECT *, sum(start_) OVER (PARTITION BY icao24 ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_ FROM f),
e AS (SELECT icao24, min(poll_time) AS started, max(poll_time) AS ended, any_value(squawk) AS squawk, arg_min(nullif(upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')), ''), poll_time) FILTER (nullif(upper(regexp_replace(callsign, '^\s+|\s+$', '', 'g')), '') IS NOT NULL) AS callsign
  FROM r WHERE squawk IN ('7700', '7600', '7500') GROUP BY icao24, run_),
steps AS (SELECT icao24, poll_time, on_ground, lead(poll_time) OVER (PARTITION BY icao24 ORDER BY poll_time) AS next_ FROM chosen),
-- The followed rows end at the first report after which the aircraft was silent for over 600 s.
upto AS (SELECT e.icao24, e.started, min(s.poll_time) AS heard FROM e JOIN steps s ON s.icao24 = e.icao24 AND s.poll_time >= e.started
  AND (s.next_ IS NULL OR s.next_ - s.poll_time > 600) GROUP BY ALL),
landed AS (SELECT u.icao24, u.started, min(s.poll_time) AS landed FROM upto u JOIN steps s ON s.icao24 = u.icao24 AND s.poll_time BETWEEN u.started AND u.heard
  AND s.on_ground GROUP BY ALL)
SELECT e.icao24, e.started, e.ended, e.squawk, CASE e.squawk WHEN '7700' THEN 'GENERAL_EMERGENCY' WHEN '7600' THEN 'RADIO_FAILURE' WHEN '7500' THEN 'HIJACK' END AS emergency_type,
  e.callsign, CASE WHEN e.callsign IS NULL THEN 'Unknown' WHEN k.carrier IS NOT NULL THEN k.carrier WHEN regexp_matches(e.callsign, '^N[0-9]') THEN 'General Aviation' ELSE 'Other' END AS carrier,
  b.region, CASE WHEN l.landed IS NOT NULL THEN 'on_ground' WHEN u.heard >= (SELECT max(poll_time) FROM state_history) - 600 THEN 'in_contact' ELSE 'lost_contact' END AS outcome,
  coalesce(l.landed, u.heard) AS outcome_time
FROM e JOIN upto u USING (icao24, started) LEFT JOIN landed l USING (icao24, started) JOIN chosen c ON c.icao24 = e.icao24 AND c.poll_time = e.started
LEFT JOIN carriers k ON k.prefix = substr(e.callsign, 1, 3)
LEFT JOIN region_boxes b ON c.latitude BETWEEN 24.4 AND 49.4 AND c.longitude BETWEEN -125.0 AND -66.9
  AND b.lat_min <= c.latitude AND c.latitude < b.lat_max AND b.lon_min <= c.longitude AND c.longitude < b.lon_max
