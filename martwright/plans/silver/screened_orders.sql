-- Every bronze order with its typed values and the reasons, if any, to refuse it.
SELECT order_id, customer_id, order_status, purchased AS order_purchase_timestamp,
       approved AS order_approved_at, dispatched AS order_delivered_carrier_date,
       received AS order_delivered_customer_date, promised AS order_estimated_delivery_date,
       order_status = 'delivered' AND received IS NULL AS is_delivery_date_missing,
       ingestion_timestamp, ingestion_date, batch_id, fields,
       list_filter([
           if(fields[4] IS NOT NULL AND purchased IS NULL, 'order_purchase_timestamp', NULL),
           if(fields[5] IS NOT NULL AND approved IS NULL, 'order_approved_at', NULL),
           if(fields[6] IS NOT NULL AND dispatched IS NULL, 'order_delivered_carrier_date', NULL),
           if(fields[7] IS NOT NULL AND received IS NULL, 'order_delivered_customer_date', NULL),
           if(fields[8] IS NOT NULL AND promised IS NULL, 'order_estimated_delivery_date', NULL)
       ], lambda name: name IS NOT NULL) AS failed_columns,
       list_filter([
           if(order_id IS NOT NULL, NULL, 'order_id'),
           if(customer_id IS NOT NULL, NULL, 'customer_id'),
           if(received IS NULL OR received >= purchased, NULL, 'order_delivered_customer_date')
       ], lambda name: name IS NOT NULL) AS failed_rules,
       len(failed_columns) + len(failed_rules) = 0 AS is_valid
FROM (
    SELECT order_id, customer_id, order_status, ingestion_timestamp, ingestion_date, batch_id,
           [order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date] AS fields,
           parse_time(order_purchase_timestamp) AS purchased,
           parse_time(order_approved_at) AS approved,
           parse_time(order_delivered_carrier_date) AS dispatched,
           parse_time(order_delivered_customer_date) AS received,
           parse_time(order_estimated_delivery_date) AS promised
    FROM bronze_orders
)
