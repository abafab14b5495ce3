WITH em AS (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY poll_time DESC, last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
  FROM state_history WHERE squawk IN ('7700', '7600', '7500')),
squawks AS (SELECT icao24, nullif(regexp_replace(callsign, '^\s+|\s+$', '', 'g'), '') AS callsign, squawk, CASE squawk WHEN '7700' THEN 'GENERAL_EMERGENCY' WHEN '7600' THEN 'RADIO_FAILURE' WHEN '7500' THEN 'HIJACK' END AS emergency_type, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude, make_timestamp(CAST(poll_time AS BIGINT) * 1000000) AS last_seen_at FROM em WHERE rn_ = 1),
both_ AS (
  SELECT icao24, callsign, squawk, emergency_type, latitude, longitude, last_seen_at AT TIME ZONE 'UTC' AS last_seen_at, 0 AS is_new
  FROM emergency_board
  UNION ALL
  SELECT *, 1 AS is_new FROM squawks),
merged AS (SELECT * EXCLUDE (rn_, is_new) FROM (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY last_seen_at DESC, is_new DESC) AS rn_ FROM both_) WHERE rn_ = 1)
SELECT * FROM merged WHERE last_seen_at > make_timestamp(CAST((SELECT max(poll_time) FROM state_history) AS BIGINT) * 1000000) - INTERVAL 10 MINUTE
