WITH snap_rows AS (SELECT * FROM state_history WHERE poll_time = (SELECT max(poll_time) FROM state_history)),
chosen AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_time ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
    FROM snap_rows) WHERE rn_ = 1),
air AS (
  SELECT icao24, poll_time, callsign, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END AS velocity, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END AS vertical_rate, baro_altitude
  FROM chosen WHERE on_ground = false)
SELECT CAST(row_number() OVER (ORDER BY d, icao24) AS INTEGER) AS rank, icao24, nullif(regexp_replace(callsign, '^\s+|\s+$', '', 'g'), '') AS callsign, latitude, longitude, d AS distance_km
FROM (SELECT *, (2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(latitude) - radians(36.9)) / 2), 2) + cos(radians(36.9)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(-95.95)) / 2), 2)))))) AS d FROM air WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
ORDER BY d, icao24 LIMIT 5
