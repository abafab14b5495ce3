WITH chosen AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_time ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
    FROM state_history) WHERE rn_ = 1),
f AS (SELECT icao24, poll_time, squawk,
  CASE WHEN lag(squawk) OVER w IS NOT DISTINCT FROM squawk AND poll_time - lag(poll_time) OVER w <= 600 THEN 0 ELSE 1 END AS start_
  FROM chosen WINDOW w AS (PARTITION BY icao24 ORDER BY poll_time)),
r AS (SELECT *, sum(start_) OVER (PARTITION BY icao24 ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_ FROM f)
SELECT icao24, min(poll_time) AS started, max(poll_time) AS ended, any_value(squawk) AS squawk, CASE any_value(squawk) WHEN '7700' THEN 'GENERAL_EMERGENCY' WHEN '7600' THEN 'RADIO_FAILURE' WHEN '7500' THEN 'HIJACK' END AS emergency_type,
  count(*) AS reports FROM r WHERE squawk IN ('7700', '7600', '7500') GROUP BY icao24, run_
