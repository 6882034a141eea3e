SELECT * EXCLUDE (ingestion_date, batch_id, fields, failed_columns, failed_rules, is_valid)
FROM screened_payments
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, payment_sequential
    ORDER BY ingestion_date DESC, batch_id DESC, payment_type DESC, payment_installments DESC,
             payment_value DESC, ingestion_timestamp DESC
)
