SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'icao24' AS column_name, count(*) AS rows, count(*) FILTER (WHERE icao24 IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'callsign' AS column_name, count(*) AS rows, count(*) FILTER (WHERE callsign IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'origin_country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE origin_country IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'time_position' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time_position IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'last_contact' AS column_name, count(*) AS rows, count(*) FILTER (WHERE last_contact IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'longitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE longitude IS NULL) AS nulls, count(*) FILTER (WHERE isnan(longitude)) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'latitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE latitude IS NULL) AS nulls, count(*) FILTER (WHERE isnan(latitude)) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'baro_altitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE baro_altitude IS NULL) AS nulls, count(*) FILTER (WHERE isnan(baro_altitude)) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'on_ground' AS column_name, count(*) AS rows, count(*) FILTER (WHERE on_ground IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'velocity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE velocity IS NULL) AS nulls, count(*) FILTER (WHERE isnan(velocity)) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'true_track' AS column_name, count(*) AS rows, count(*) FILTER (WHERE true_track IS NULL) AS nulls, count(*) FILTER (WHERE isnan(true_track)) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'vertical_rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vertical_rate IS NULL) AS nulls, count(*) FILTER (WHERE isnan(vertical_rate)) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'sensors' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sensors IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'geo_altitude' AS column_name, count(*) AS rows, count(*) FILTER (WHERE geo_altitude IS NULL) AS nulls, count(*) FILTER (WHERE isnan(geo_altitude)) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'squawk' AS column_name, count(*) AS rows, count(*) FILTER (WHERE squawk IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'spi' AS column_name, count(*) AS rows, count(*) FILTER (WHERE spi IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'position_source' AS column_name, count(*) AS rows, count(*) FILTER (WHERE position_source IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
UNION ALL
SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, 'poll_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE poll_time IS NULL) AS nulls, CAST(0 AS BIGINT) AS nans FROM state_history GROUP BY 1
