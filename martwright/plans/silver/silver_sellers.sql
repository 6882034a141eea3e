SELECT * EXCLUDE (ingestion_date, batch_id)
FROM seller_versions
QUALIFY 1 = row_number() OVER (PARTITION BY seller_id ORDER BY ingestion_date DESC, batch_id DESC)
