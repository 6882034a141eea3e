SELECT order_id, order_item_id, order_purchase_timestamp, order_status, customer_unique_id,
       customer_city, customer_state, product_id, seller_id, price, freight_value
FROM silver_items
JOIN orders_enriched USING (order_id)
