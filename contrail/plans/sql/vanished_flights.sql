WITH chosen AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, poll_time ORDER BY last_contact DESC NULLS LAST, callsign DESC NULLS LAST, origin_country DESC NULLS LAST, time_position DESC NULLS LAST, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END DESC NULLS LAST, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END DESC NULLS LAST, CASE WHEN isnan(baro_altitude) THEN NULL ELSE baro_altitude END DESC NULLS LAST, on_ground DESC NULLS LAST, CASE WHEN isnan(velocity) THEN NULL ELSE velocity END DESC NULLS LAST, CASE WHEN isnan(true_track) THEN NULL ELSE true_track END DESC NULLS LAST, CASE WHEN isnan(vertical_rate) THEN NULL ELSE vertical_rate END DESC NULLS LAST, sensors DESC NULLS LAST, CASE WHEN isnan(geo_altitude) THEN NULL ELSE geo_altitude END DESC NULLS LAST, squawk DESC NULLS LAST, spi DESC NULLS LAST, position_source DESC NULLS LAST) AS rn_
    FROM state_history) WHERE rn_ = 1),
seen AS (SELECT *, lead(poll_time) OVER (PARTITION BY icao24 ORDER BY poll_time) AS next_report FROM chosen),
up AS (SELECT *, coalesce(poll_time - lag(poll_time) OVER (PARTITION BY icao24 ORDER BY poll_time) > 600, true) AS new_ FROM seen WHERE on_ground = false),
leg AS (SELECT *, sum(new_::INT) OVER (PARTITION BY icao24 ORDER BY poll_time) AS leg_ FROM up),
ends AS (SELECT icao24, min(poll_time) AS first_seen, max(poll_time) AS last_seen FROM leg GROUP BY icao24, leg_),
polls AS (SELECT poll_time, lead(poll_time, 2) OVER (ORDER BY poll_time) AS second_ FROM (SELECT DISTINCT poll_time FROM state_history)),
tail AS (
  SELECT e.*, s.next_report, s.callsign, s.latitude, s.longitude, s.baro_altitude, s.squawk, CASE WHEN isnan(s.vertical_rate) THEN NULL ELSE s.vertical_rate END AS rate, CASE WHEN isnan(s.velocity) THEN NULL ELSE s.velocity END * 0.3 / 6371.0088 AS arc,
    radians(CASE WHEN isnan(s.true_track) THEN NULL ELSE s.true_track END) AS theta, radians(CASE WHEN isnan(s.latitude) THEN NULL ELSE s.latitude END) AS phi, CASE WHEN isnan(s.latitude) THEN NULL ELSE s.latitude END AS la, CASE WHEN isnan(s.longitude) THEN NULL ELSE s.longitude END AS lo, p.second_
  FROM ends e JOIN seen s ON s.icao24 = e.icao24 AND s.poll_time = e.last_seen JOIN polls p ON p.poll_time = e.last_seen),
ahead AS (SELECT *, asin(sin(phi) * cos(arc) + cos(phi) * sin(arc) * cos(theta)) AS phi2 FROM tail),
reached AS (SELECT *, CASE WHEN arc = 0 THEN la ELSE degrees(phi2) END AS la2,
  CASE WHEN arc = 0 THEN lo ELSE lo + degrees(atan2(sin(theta) * sin(arc) * cos(phi), cos(arc) - sin(phi) * sin(phi2))) END AS lo2 FROM ahead)
SELECT icao24, first_seen, last_seen, nullif(regexp_replace(callsign, '^\s+|\s+$', '', 'g'), '') AS callsign, latitude, longitude, baro_altitude, squawk
FROM reached
WHERE second_ IS NOT NULL AND (next_report IS NULL OR next_report > second_) AND (rate IS NULL OR rate >= -2)
  AND la BETWEEN 24.4 AND 49.4 AND lo BETWEEN -125.0 AND -66.9
  AND (arc IS NULL OR theta IS NULL OR (la2 BETWEEN 24.4 AND 49.4 AND lo2 BETWEEN -125.0 AND -66.9))
