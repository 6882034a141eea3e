SELECT dataset, batch_id, fields, failed_columns FROM screened_rows WHERE len(failed_columns) > 0
