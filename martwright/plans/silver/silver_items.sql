SELECT * EXCLUDE (ingestion_date, batch_id) FROM current_items
