WITH chosen AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_time ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
    FROM state_history) WHERE rn_ = 1),
placed AS (SELECT icao24, poll_time, latitude, longitude FROM chosen WHERE CASE WHEN isnan(latitude) THEN NULL ELSE latitude END IS NOT NULL AND CASE WHEN isnan(longitude) THEN NULL ELSE longitude END IS NOT NULL),
pairs AS (SELECT icao24, lag(poll_time) OVER w AS from_time, poll_time AS to_time, lag(latitude) OVER w AS la0, lag(longitude) OVER w AS lo0, latitude, longitude
  FROM placed WINDOW w AS (PARTITION BY icao24 ORDER BY poll_time)),
m AS (SELECT icao24, from_time, to_time, (2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(latitude) - radians(la0)) / 2), 2) + cos(radians(la0)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(lo0)) / 2), 2)))))) AS distance_km FROM pairs WHERE from_time IS NOT NULL)
SELECT icao24, from_time, to_time, distance_km, distance_km * 1000 / (to_time - from_time) AS implied_speed_ms FROM m
WHERE distance_km * 1000 / (to_time - from_time) > 400
