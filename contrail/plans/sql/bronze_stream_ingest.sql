WITH frames AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM state_messages),
texts AS (SELECT topic, "partition", "offset", "key", "value", decode("value") AS t FROM frames),
objs AS (SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_obj FROM texts),
dec AS (SELECT topic, "partition", "offset", "key", "value", NOT is_obj AS corrupt,
  CASE WHEN is_obj THEN json_extract_string(t, '$.icao24') END AS icao24,
  CASE WHEN is_obj THEN json_extract_string(t, '$.callsign') END AS callsign,
  CASE WHEN is_obj THEN json_extract_string(t, '$.origin_country') END AS origin_country,
  CASE WHEN is_obj AND json_type(t, '$.time_position') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.time_position') AS BIGINT) END AS time_position,
  CASE WHEN is_obj AND json_type(t, '$.last_contact') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.last_contact') AS BIGINT) END AS last_contact,
  CASE WHEN is_obj AND json_type(t, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.longitude') AS DOUBLE) WHEN is_obj AND json_type(t, '$.longitude') = 'VARCHAR' AND json_extract_string(t, '$.longitude') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(t, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN is_obj AND json_type(t, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.latitude') AS DOUBLE) WHEN is_obj AND json_type(t, '$.latitude') = 'VARCHAR' AND json_extract_string(t, '$.latitude') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(t, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN is_obj AND json_type(t, '$.baro_altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.baro_altitude') AS DOUBLE) WHEN is_obj AND json_type(t, '$.baro_altitude') = 'VARCHAR' AND json_extract_string(t, '$.baro_altitude') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(t, '$.baro_altitude') AS DOUBLE) END AS baro_altitude,
  CASE WHEN is_obj AND json_type(t, '$.on_ground') = 'BOOLEAN' THEN CAST(json_extract_string(t, '$.on_ground') AS BOOLEAN) END AS on_ground,
  CASE WHEN is_obj AND json_type(t, '$.velocity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.velocity') AS DOUBLE) WHEN is_obj AND json_type(t, '$.velocity') = 'VARCHAR' AND json_extract_string(t, '$.velocity') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(t, '$.velocity') AS DOUBLE) END AS velocity,
  CASE WHEN is_obj AND json_type(t, '$.true_track') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.true_track') AS DOUBLE) WHEN is_obj AND json_type(t, '$.true_track') = 'VARCHAR' AND json_extract_string(t, '$.true_track') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(t, '$.true_track') AS DOUBLE) END AS true_track,
  CASE WHEN is_obj AND json_type(t, '$.vertical_rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.vertical_rate') AS DOUBLE) WHEN is_obj AND json_type(t, '$.vertical_rate') = 'VARCHAR' AND json_extract_string(t, '$.vertical_rate') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(t, '$.vertical_rate') AS DOUBLE) END AS vertical_rate,
  CASE WHEN is_obj AND json_type(t, '$.sensors') = 'ARRAY' THEN TRY_CAST(json_extract(t, '$.sensors') AS INTEGER[]) END AS sensors,
  CASE WHEN is_obj AND json_type(t, '$.geo_altitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.geo_altitude') AS DOUBLE) WHEN is_obj AND json_type(t, '$.geo_altitude') = 'VARCHAR' AND json_extract_string(t, '$.geo_altitude') IN ('NaN', 'Infinity', '-Infinity') THEN CAST(json_extract_string(t, '$.geo_altitude') AS DOUBLE) END AS geo_altitude,
  CASE WHEN is_obj THEN json_extract_string(t, '$.squawk') END AS squawk,
  CASE WHEN is_obj AND json_type(t, '$.spi') = 'BOOLEAN' THEN CAST(json_extract_string(t, '$.spi') AS BOOLEAN) END AS spi,
  CASE WHEN is_obj AND json_type(t, '$.position_source') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.position_source') AS INTEGER) END AS position_source,
  CASE WHEN is_obj AND json_type(t, '$.poll_time') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.poll_time') AS BIGINT) END AS poll_time
  FROM objs),
checked AS (SELECT *, list_filter([
    CASE WHEN "value" IS NULL THEN 'null_value' END,
    CASE WHEN corrupt AND "value" IS NOT NULL THEN 'corrupt' END,
    CASE WHEN icao24 IS NULL THEN 'icao24_null' END,
    CASE WHEN poll_time IS NULL THEN 'poll_time_null' END,
    CASE WHEN length(icao24) > 10 THEN 'icao24_too_long' END,
    CASE WHEN length(callsign) > 20 THEN 'callsign_too_long' END,
    CASE WHEN length(origin_country) > 100 THEN 'origin_country_too_long' END,
    CASE WHEN length(squawk) > 4 THEN 'squawk_too_long' END,
    CASE WHEN position_source NOT BETWEEN -32768 AND 32767 THEN 'position_source_range' END],
    lambda x: x IS NOT NULL) AS reasons FROM dec),
accepted AS (SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, poll_time FROM checked WHERE len(reasons) = 0)
SELECT icao24, callsign, origin_country, time_position, last_contact, longitude, latitude, baro_altitude, on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk, spi, position_source, poll_time, (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS poll_date FROM accepted
