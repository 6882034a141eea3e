-- Months before November 2023 as the batches before 2024 give them; later months as they are now.
WITH first_orders AS (
    SELECT * FROM order_versions
    WHERE ingestion_date < DATE '2024-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY ingestion_date DESC, batch_id DESC
    )
), first_items AS (
    SELECT * FROM screened_items
    WHERE is_valid AND ingestion_date < DATE '2024-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY ingestion_date DESC, batch_id DESC, product_id DESC, seller_id DESC,
                 shipping_limit_date DESC, price DESC
    )
), stored_items AS (
    SELECT order_id, order_purchase_timestamp, order_status, price
    FROM first_items JOIN first_orders USING (order_id)
    WHERE coalesce(order_purchase_timestamp < TIMESTAMP '2023-11-01', true) AND customer_id IN (
        SELECT customer_id FROM bronze_customers WHERE ingestion_date < DATE '2024-01-01'
    )
    UNION ALL
    SELECT order_id, order_purchase_timestamp, order_status, price
    FROM fact_order_items
    WHERE order_purchase_timestamp >= TIMESTAMP '2023-11-01'
)
SELECT strftime(order_purchase_timestamp, '%Y%m')::INTEGER AS purchase_month,
       count(*) AS row_count, count(DISTINCT order_id) AS orders,
       count(*) FILTER (order_status = 'delivered') AS delivered_items, sum(price) AS total_price
FROM stored_items
GROUP BY ALL
