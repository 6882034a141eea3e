SELECT 'fact_orders' AS table_name, count(*) AS row_count,
       count(DISTINCT date_trunc('month', order_purchase_timestamp)) AS months,
       sum(payment_value) AS total
FROM fact_orders
UNION ALL
SELECT 'fact_order_items', count(*),
       count(DISTINCT date_trunc('month', order_purchase_timestamp)), sum(price)
FROM fact_order_items
UNION ALL SELECT 'dim_delivery', count(*), NULL, sum(delivery_days)::DOUBLE FROM dim_delivery
UNION ALL SELECT 'dim_reviews', count(*), NULL, sum(review_score) FROM dim_reviews
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM dim_product
UNION ALL SELECT 'dim_seller', count(*), NULL, NULL FROM dim_seller
UNION ALL SELECT 'dim_location', count(*), NULL, NULL FROM dim_location
