WITH v AS (SELECT time AS poll_time, CAST(generate_subscripts(states, 1) - 1 AS INTEGER) AS pos, unnest(states) AS s FROM poll_responses WHERE states IS NOT NULL)
SELECT poll_time, arg_min(s[1], struct_pack(p := pos, i := s[1])) AS icao24 FROM v
WHERE s[1] IS NOT NULL AND s[1] <> '' GROUP BY poll_time
