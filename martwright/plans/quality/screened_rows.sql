-- Every bronze row of every dataset with the reasons, if any, to refuse it.
SELECT dataset, ingestion_date, batch_id, fields, coalesce(failed_columns, []) AS failed_columns,
       coalesce(failed_rules, []) AS failed_rules, coalesce(is_valid, true) AS is_valid
FROM (
    SELECT 'orders' AS dataset, * FROM screened_orders
    UNION ALL BY NAME SELECT 'customers' AS dataset, * FROM bronze_customers
    UNION ALL BY NAME SELECT 'order_items' AS dataset, * FROM screened_items
    UNION ALL BY NAME SELECT 'order_payments' AS dataset, * FROM screened_payments
    UNION ALL BY NAME SELECT 'order_reviews' AS dataset, * FROM screened_reviews
    UNION ALL BY NAME SELECT 'products' AS dataset, * FROM screened_products
    UNION ALL BY NAME SELECT 'sellers' AS dataset, * FROM bronze_sellers
    UNION ALL BY NAME SELECT 'geolocation' AS dataset, * FROM screened_geolocation
)
