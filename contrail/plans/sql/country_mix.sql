SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, origin_country, count(*) AS reports, count(DISTINCT icao24) AS aircraft FROM state_history GROUP BY 1, 2
