WITH RECURSIVE chosen AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_time ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
    FROM state_history) WHERE rn_ = 1),
p AS (SELECT poll_time, icao24, latitude, longitude, baro_altitude FROM chosen WHERE on_ground = false
  AND CASE WHEN isnan(latitude) THEN NULL ELSE latitude END IS NOT NULL AND CASE WHEN isnan(longitude) THEN NULL ELSE longitude END IS NOT NULL AND CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END IS NOT NULL),
m AS (SELECT a.poll_time, a.icao24 AS icao24_a, b.icao24 AS icao24_b, (2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))))) AS distance_km,
  abs(a.baro_altitude - b.baro_altitude) AS vertical_m FROM p a JOIN p b ON a.poll_time = b.poll_time AND a.icao24 < b.icao24),
pairs AS (SELECT * FROM m WHERE distance_km < 9.26 AND vertical_m < 304.8),
edges AS (SELECT poll_time, icao24_a AS s, icao24_b AS d FROM pairs UNION ALL SELECT poll_time, icao24_b, icao24_a FROM pairs),
reach(poll_time, node, other) AS (
  SELECT poll_time, s, d FROM edges
  UNION
  SELECT r.poll_time, r.node, e.d FROM reach r JOIN edges e ON e.poll_time = r.poll_time AND e.s = r.other),
comp AS (SELECT poll_time, node, least(node, min(other)) AS cluster_id FROM reach GROUP BY poll_time, node)
SELECT poll_time, node AS icao24, cluster_id, count(*) OVER (PARTITION BY poll_time, cluster_id) AS cluster_size FROM comp
