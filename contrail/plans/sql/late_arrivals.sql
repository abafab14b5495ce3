WITH l AS (SELECT (DATE '1970-01-01' + CAST(floor(poll_time / 86400) AS INTEGER)) AS utc_date, epoch_us(ingested_at) / 1e6 - poll_time AS lag_s FROM state_history)
SELECT utc_date, count(*) AS rows, count(*) FILTER (WHERE lag_s > 600) AS late_rows, max(lag_s) AS max_lag_s_seen,
  count(*) FILTER (WHERE lag_s > 600) / count(*) AS late_share FROM l GROUP BY 1
