SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, order_approved_at,
       order_delivered_carrier_date, order_estimated_delivery_date, is_delivery_date_missing,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER
           AS delivery_days
FROM silver_orders
WHERE order_status = 'delivered'
