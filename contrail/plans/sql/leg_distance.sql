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
kept AS (SELECT * FROM lr WHERE CASE WHEN isnan(latitude) THEN NULL ELSE latitude END IS NOT NULL AND CASE WHEN isnan(longitude) THEN NULL ELSE longitude END IS NOT NULL),
seg AS (SELECT *, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo,
  first_value(latitude) OVER w2 AS fla, first_value(longitude) OVER w2 AS flo, last_value(latitude) OVER w2 AS lla, last_value(longitude) OVER w2 AS llo
  FROM kept WINDOW w AS (PARTITION BY icao24, first_seen ORDER BY poll_time),
  w2 AS (PARTITION BY icao24, first_seen ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
agg AS (SELECT icao24, first_seen, count(*) AS n, sum(CASE WHEN pla IS NOT NULL THEN (2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(latitude) - radians(pla)) / 2), 2) + cos(radians(pla)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(plo)) / 2), 2)))))) END) AS path,
  any_value((2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(lla) - radians(fla)) / 2), 2) + cos(radians(fla)) * cos(radians(lla)) * pow(sin((radians(llo) - radians(flo)) / 2), 2))))))) AS straight FROM seg GROUP BY 1, 2)
SELECT l.icao24, l.first_seen, CASE WHEN n >= 2 THEN path END AS path_km, CASE WHEN n >= 2 THEN straight END AS straight_km
FROM legs l LEFT JOIN agg a USING (icao24, first_seen)
