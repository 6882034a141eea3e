-- The row that each batch on its own would keep for an order.
SELECT * EXCLUDE (fields, failed_columns, failed_rules, is_valid)
FROM screened_orders
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, ingestion_date, batch_id
    ORDER BY customer_id DESC, order_status DESC, order_purchase_timestamp DESC,
             order_approved_at DESC, order_delivered_carrier_date DESC,
             order_delivered_customer_date DESC, order_estimated_delivery_date DESC,
             ingestion_timestamp DESC
)
