WITH kept (dataset, final_rows, missing_delivery_dates) AS (
    SELECT 'orders', count(*), count(*) FILTER (is_delivery_date_missing) FROM silver_orders
    UNION ALL SELECT 'customers', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'order_items', count(*), NULL FROM silver_items
    UNION ALL SELECT 'order_payments', count(*), NULL FROM silver_payments
    UNION ALL SELECT 'order_reviews', count(*), NULL FROM silver_reviews
    UNION ALL SELECT 'products', count(*), NULL FROM silver_products
    UNION ALL SELECT 'sellers', count(*), NULL FROM silver_sellers
    UNION ALL SELECT 'geolocation', count(*), NULL FROM silver_geolocation
)
SELECT dataset, count(batch_id) AS initial_rows,
       count(*) FILTER (len(failed_columns) > 0) AS quarantined_rows,
       count(*) FILTER (len(failed_columns) = 0 AND NOT is_valid) AS rejected_rows,
       count(*) FILTER (is_valid) - final_rows AS duplicate_rows,
       final_rows, missing_delivery_dates
FROM kept
LEFT JOIN screened_rows USING (dataset)
GROUP BY dataset, final_rows, missing_delivery_dates
