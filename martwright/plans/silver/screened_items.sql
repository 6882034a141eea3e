-- Every bronze item with its typed values and the reasons, if any, to refuse it.
SELECT order_id, item AS order_item_id, product_id, seller_id, ship_by AS shipping_limit_date,
       amount AS price, freight AS freight_value,
       ingestion_timestamp, ingestion_date, batch_id, fields,
       list_filter([
           if(fields[2] IS NOT NULL AND item IS NULL, 'order_item_id', NULL),
           if(fields[5] IS NOT NULL AND ship_by IS NULL, 'shipping_limit_date', NULL),
           if(fields[6] IS NOT NULL AND amount IS NULL, 'price', NULL),
           if(fields[7] IS NOT NULL AND freight IS NULL, 'freight_value', NULL)
       ], lambda name: name IS NOT NULL) AS failed_columns,
       list_filter([
           if(order_id IS NOT NULL, NULL, 'order_id'),
           if(product_id IS NOT NULL, NULL, 'product_id'),
           if(amount > 0, NULL, 'price'),
           if(freight >= 0, NULL, 'freight_value')
       ], lambda name: name IS NOT NULL) AS failed_rules,
       len(failed_columns) + len(failed_rules) = 0 AS is_valid
FROM (
    SELECT order_id, product_id, seller_id, ingestion_timestamp, ingestion_date, batch_id,
           [order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
            freight_value] AS fields,
           parse_int(order_item_id) AS item,
           parse_time(shipping_limit_date) AS ship_by,
           parse_double(price) AS amount,
           parse_double(freight_value) AS freight
    FROM bronze_order_items
)
