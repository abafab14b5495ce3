WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM state_messages),
o AS (SELECT topic, "partition", count(*) FILTER (WHERE "timestamp" < prev_ts) AS out_of_order FROM
  (SELECT *, lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM d) GROUP BY 1, 2),
c AS (SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS frames, min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp FROM state_messages GROUP BY 1, 2)
SELECT topic, "partition", rows, frames, rows - frames AS duplicate_rows, min_offset, max_offset, max_offset - min_offset + 1 - frames AS missing_offsets,
  first_timestamp, last_timestamp, out_of_order FROM c JOIN o USING (topic, "partition")
