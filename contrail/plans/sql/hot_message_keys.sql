WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM state_messages),
k AS (SELECT "key", count(*) AS frames FROM d WHERE "key" IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY frames DESC, "key") AS INTEGER) AS rank, decode("key") AS key_text, frames,
  frames / (SELECT count(*) FROM d) AS share FROM k ORDER BY frames DESC, "key" LIMIT 20
