WITH chosen AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_time ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
    FROM state_history) WHERE rn_ = 1),
pc AS (SELECT poll_time, CAST(count(*) FILTER (WHERE on_ground = false) AS INTEGER) AS flights_in_air FROM chosen GROUP BY poll_time),
air AS (
  SELECT icao24, poll_time, callsign, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END AS vertical_rate, baro_altitude
  FROM chosen WHERE on_ground = false)
SELECT poll_time, 'summary' AS board, 'flights_in_air' AS label, flights_in_air AS flight_count FROM pc
UNION ALL
SELECT poll_time, 'phases', CASE WHEN vertical_rate IS NULL THEN 'unknown' WHEN vertical_rate > 2 THEN 'climbing' WHEN vertical_rate < -2 THEN 'descending' ELSE 'cruising' END, CAST(count(*) AS INTEGER) FROM air GROUP BY 1, 2, 3
UNION ALL
SELECT a.poll_time, 'regions', b.region, CAST(count(*) AS INTEGER) FROM air a JOIN region_boxes b ON a.latitude BETWEEN 24.4 AND 49.4 AND a.longitude BETWEEN -125.0 AND -66.9 AND b.lat_min <= a.latitude AND a.latitude < b.lat_max AND b.lon_min <= a.longitude AND a.longitude < b.lon_max GROUP BY 1, 2, 3
UNION ALL
SELECT a.poll_time, 'carriers', CASE WHEN nullif(upper(regexp_replace(a.callsign, '^\s+|\s+$', '', 'g')), '') IS NULL THEN 'Unknown' WHEN k.carrier IS NOT NULL THEN k.carrier WHEN regexp_matches(nullif(upper(regexp_replace(a.callsign, '^\s+|\s+$', '', 'g')), ''), '^N[0-9]') THEN 'General Aviation' ELSE 'Other' END, CAST(count(*) AS INTEGER) FROM air a LEFT JOIN carriers k ON k.prefix = substr(nullif(upper(regexp_replace(a.callsign, '^\s+|\s+$', '', 'g')), ''), 1, 3) GROUP BY 1, 2, 3
