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
ends AS (SELECT l.icao24, l.first_seen, f.latitude AS la0, f.longitude AS lo0, e.latitude AS la1, e.longitude AS lo1
  FROM legs l JOIN lr f ON f.icao24 = l.icao24 AND f.poll_time = l.first_seen JOIN lr e ON e.icao24 = l.icao24 AND e.poll_time = l.last_seen),
placed AS (SELECT e.*, coalesce(b0.region, 'Unplaced') AS from_region, coalesce(b1.region, 'Unplaced') AS to_region FROM ends e
  LEFT JOIN region_boxes b0 ON CASE WHEN isnan(e.la0) THEN NULL ELSE e.la0 END BETWEEN 24.4 AND 49.4 AND CASE WHEN isnan(e.lo0) THEN NULL ELSE e.lo0 END BETWEEN -125.0 AND -66.9 AND b0.lat_min <= CASE WHEN isnan(e.la0) THEN NULL ELSE e.la0 END AND CASE WHEN isnan(e.la0) THEN NULL ELSE e.la0 END < b0.lat_max AND b0.lon_min <= CASE WHEN isnan(e.lo0) THEN NULL ELSE e.lo0 END AND CASE WHEN isnan(e.lo0) THEN NULL ELSE e.lo0 END < b0.lon_max
  LEFT JOIN region_boxes b1 ON CASE WHEN isnan(e.la1) THEN NULL ELSE e.la1 END BETWEEN 24.4 AND 49.4 AND CASE WHEN isnan(e.lo1) THEN NULL ELSE e.lo1 END BETWEEN -125.0 AND -66.9 AND b1.lat_min <= CASE WHEN isnan(e.la1) THEN NULL ELSE e.la1 END AND CASE WHEN isnan(e.la1) THEN NULL ELSE e.la1 END < b1.lat_max AND b1.lon_min <= CASE WHEN isnan(e.lo1) THEN NULL ELSE e.lo1 END AND CASE WHEN isnan(e.lo1) THEN NULL ELSE e.lo1 END < b1.lon_max)
SELECT from_region, to_region, count(*) AS legs FROM placed GROUP BY 1, 2
