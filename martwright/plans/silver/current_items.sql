-- The winning row of each item, with its batch.
SELECT * EXCLUDE (fields, failed_columns, failed_rules, is_valid)
FROM screened_items
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY ingestion_date DESC, batch_id DESC, product_id DESC, seller_id DESC,
             shipping_limit_date DESC, price DESC, freight_value DESC, ingestion_timestamp DESC
)
