SELECT poll_date, count(*) AS rows, min(poll_time) AS first_poll_time, max(poll_time) AS last_poll_time, min(ingested_at) AS first_ingested_at,
  max(ingested_at) AS last_ingested_at, count(*) FILTER (WHERE poll_date <> (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER))) AS misfiled_rows FROM state_history GROUP BY poll_date
