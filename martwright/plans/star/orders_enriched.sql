SELECT o.* EXCLUDE (ingestion_timestamp), c.* EXCLUDE (customer_id, ingestion_timestamp)
FROM silver_orders o
JOIN silver_customers c ON o.customer_id = c.customer_id
