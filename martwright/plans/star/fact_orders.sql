SELECT order_id, order_purchase_timestamp, customer_unique_id, customer_city, customer_state,
       order_status, payment_value, review_score
FROM orders_enriched
LEFT JOIN payments_per_order USING (order_id)
LEFT JOIN dim_reviews USING (order_id)
