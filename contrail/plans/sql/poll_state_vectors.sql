WITH v AS (SELECT time AS poll_time, CAST(generate_subscripts(states, 1) - 1 AS INTEGER) AS pos, unnest(states) AS s FROM poll_responses WHERE states IS NOT NULL)
SELECT poll_time, pos, s[1] AS icao24, s[2] AS callsign, s[3] AS origin_country, TRY_CAST(s[4] AS BIGINT) AS time_position, TRY_CAST(s[5] AS BIGINT) AS last_contact,
  TRY_CAST(s[6] AS DOUBLE) AS longitude, TRY_CAST(s[7] AS DOUBLE) AS latitude, TRY_CAST(s[8] AS DOUBLE) AS baro_altitude,
  CASE s[9] WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground, TRY_CAST(s[10] AS DOUBLE) AS velocity,
  TRY_CAST(s[11] AS DOUBLE) AS true_track, TRY_CAST(s[12] AS DOUBLE) AS vertical_rate, TRY_CAST(s[13] AS INTEGER[]) AS sensors,
  TRY_CAST(s[14] AS DOUBLE) AS geo_altitude, s[15] AS squawk, CASE s[16] WHEN 'true' THEN true WHEN 'false' THEN false END AS spi,
  TRY_CAST(s[17] AS INTEGER) AS position_source FROM v
