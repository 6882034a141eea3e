SELECT link, missing_value, count(*) AS child_rows
FROM (
    SELECT 'orders.customer_id', customer_id
    FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'items.order_id', order_id FROM silver_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'payments.order_id', order_id
    FROM silver_payments ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'reviews.order_id', order_id FROM silver_reviews ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'items.product_id', product_id
    FROM silver_items ANTI JOIN silver_products USING (product_id)
    UNION ALL
    SELECT 'items.seller_id', seller_id FROM silver_items ANTI JOIN silver_sellers USING (seller_id)
    UNION ALL
    SELECT 'customers.customer_zip_code_prefix', customer_zip_code_prefix
    FROM silver_customers
    ANTI JOIN silver_geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL
    SELECT 'sellers.seller_zip_code_prefix', seller_zip_code_prefix
    FROM silver_sellers
    ANTI JOIN silver_geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
) AS orphans (link, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
