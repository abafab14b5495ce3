SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, position_source, CASE position_source WHEN 0 THEN 'ADS-B' WHEN 1 THEN 'ASTERIX' WHEN 2 THEN 'MLAT' WHEN 3 THEN 'FLARM' END AS source_name, count(*) AS reports FROM state_history GROUP BY 1, 2
