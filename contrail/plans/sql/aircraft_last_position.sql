WITH placed AS (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY poll_time DESC, last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
  FROM state_history WHERE CASE WHEN isnan(latitude) THEN NULL ELSE latitude END IS NOT NULL AND CASE WHEN isnan(longitude) THEN NULL ELSE longitude END IS NOT NULL)
SELECT icao24, poll_time, latitude, longitude, baro_altitude, on_ground, nullif(regexp_replace(callsign, '^\s+|\s+$', '', 'g'), '') AS callsign FROM placed WHERE rn_ = 1
