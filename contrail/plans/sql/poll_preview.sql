WITH c AS (
  SELECT DISTINCT time AS poll_time, CAST(generate_subscripts(states, 1) - 1 AS INTEGER) AS pos, unnest(states) AS vector
  FROM poll_responses WHERE states IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY poll_time ORDER BY pos,
    list_transform(vector, lambda x: {'n': x IS NULL, 't': coalesce(x, '')})) AS rk
  FROM c)
SELECT poll_time, CAST(rk AS INTEGER) AS rank, pos, vector FROM r WHERE rk <= 3
