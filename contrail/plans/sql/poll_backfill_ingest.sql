WITH d AS (SELECT DISTINCT time, states FROM poll_responses),
v AS (SELECT time AS poll_time, unnest(states) AS s FROM d WHERE states IS NOT NULL),
t AS (SELECT s[1] AS icao24, s[2] AS callsign, s[3] AS origin_country, TRY_CAST(s[4] AS BIGINT) AS time_position, TRY_CAST(s[5] AS BIGINT) AS last_contact,
  TRY_CAST(s[6] AS DOUBLE) AS longitude, TRY_CAST(s[7] AS DOUBLE) AS latitude, TRY_CAST(s[8] AS DOUBLE) AS baro_altitude,
  CASE s[9] WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground, TRY_CAST(s[10] AS DOUBLE) AS velocity,
  TRY_CAST(s[11] AS DOUBLE) AS true_track, TRY_CAST(s[12] AS DOUBLE) AS vertical_rate, TRY_CAST(s[13] AS INTEGER[]) AS sensors,
  TRY_CAST(s[14] AS DOUBLE) AS geo_altitude, s[15] AS squawk, CASE s[16] WHEN 'true' THEN true WHEN 'false' THEN false END AS spi,
  TRY_CAST(s[17] AS INTEGER) AS position_source, poll_time FROM v)
SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, poll_time, (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS poll_date FROM t
WHERE icao24 IS NOT NULL AND poll_time IS NOT NULL AND coalesce(length(icao24) <= 10, true) AND coalesce(length(callsign) <= 20, true)
  AND coalesce(length(origin_country) <= 100, true) AND coalesce(length(squawk) <= 4, true)
  AND coalesce(position_source BETWEEN -32768 AND 32767, true)
