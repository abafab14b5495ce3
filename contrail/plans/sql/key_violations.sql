WITH eb AS (SELECT icao24 AS k, * FROM emergency_board),
cr AS (SELECT prefix AS k, * FROM carriers),
findings AS (
  SELECT 'emergency_board' AS table_name, k AS key_value, 'null_column' AS problem, c AS "column" FROM eb,
    (VALUES ('squawk'), ('emergency_type'), ('last_seen_at'), ('updated_at')) v(c)
  WHERE (c = 'squawk' AND squawk IS NULL) OR (c = 'emergency_type' AND emergency_type IS NULL)
     OR (c = 'last_seen_at' AND last_seen_at IS NULL) OR (c = 'updated_at' AND updated_at IS NULL)
  UNION ALL
  SELECT 'emergency_board', k, 'too_long', 'icao24' FROM eb WHERE length(icao24) > 10
  UNION ALL
  SELECT 'emergency_board', k, 'too_long', 'squawk' FROM eb WHERE length(squawk) > 4
  UNION ALL
  SELECT 'carriers', k, 'null_column', 'carrier' FROM cr WHERE carrier IS NULL)
SELECT table_name, key_value, problem, "column", count(*) AS rows FROM findings GROUP BY ALL
UNION ALL
SELECT 'emergency_board', k, CASE WHEN k IS NULL THEN 'null_key' ELSE 'duplicate_key' END, NULL, count(*) FROM eb GROUP BY k
HAVING k IS NULL OR count(*) > 1
UNION ALL
SELECT 'carriers', k, CASE WHEN k IS NULL THEN 'null_key' ELSE 'duplicate_key' END, NULL, count(*) FROM cr GROUP BY k
HAVING k IS NULL OR count(*) > 1
