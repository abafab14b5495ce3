SELECT count(*) AS row_count, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at FROM state_history
