-- Every bronze payment with its typed values and the reasons, if any, to refuse it.
SELECT order_id, sequential AS payment_sequential, payment_type,
       installments AS payment_installments, amount AS payment_value,
       ingestion_timestamp, ingestion_date, batch_id, fields,
       list_filter([
           if(fields[2] IS NOT NULL AND sequential IS NULL, 'payment_sequential', NULL),
           if(fields[4] IS NOT NULL AND installments IS NULL, 'payment_installments', NULL),
           if(fields[5] IS NOT NULL AND amount IS NULL, 'payment_value', NULL)
       ], lambda name: name IS NOT NULL) AS failed_columns,
       list_filter([
           if(installments >= 1, NULL, 'payment_installments'),
           if(amount > 0, NULL, 'payment_value')
       ], lambda name: name IS NOT NULL) AS failed_rules,
       len(failed_columns) + len(failed_rules) = 0 AS is_valid
FROM (
    SELECT order_id, payment_type, ingestion_timestamp, ingestion_date, batch_id,
           [order_id, payment_sequential, payment_type, payment_installments,
            payment_value] AS fields,
           parse_int(payment_sequential) AS sequential,
           parse_int(payment_installments) AS installments,
           parse_double(payment_value) AS amount
    FROM bronze_order_payments
)
