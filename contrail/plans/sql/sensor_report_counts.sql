WITH rows_ AS (SELECT row_number() OVER () AS rid, icao24, poll_time, sensors FROM state_history WHERE sensors IS NOT NULL),
pairs AS (SELECT DISTINCT rid, icao24, poll_time, s AS sensor FROM (SELECT rid, icao24, poll_time, unnest(sensors) AS s FROM rows_) WHERE s IS NOT NULL)
SELECT sensor, count(*) AS reports, count(DISTINCT icao24) AS aircraft, min(poll_time) AS first_poll_time, max(poll_time) AS last_poll_time
FROM pairs GROUP BY sensor
