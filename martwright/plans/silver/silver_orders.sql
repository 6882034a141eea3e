SELECT * EXCLUDE (ingestion_date, batch_id)
FROM order_versions
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC, batch_id DESC)
