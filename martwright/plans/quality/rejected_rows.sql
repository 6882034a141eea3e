SELECT dataset, batch_id, fields, failed_rules
FROM screened_rows
WHERE len(failed_columns) = 0 AND len(failed_rules) > 0
