WITH known_orders AS (
    SELECT * FROM order_versions
    WHERE ingestion_date <= DATE '2023-07-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY ingestion_date DESC, batch_id DESC
    )
), known_payments AS (
    SELECT * FROM screened_payments
    WHERE is_valid AND ingestion_date <= DATE '2023-07-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, payment_sequential
        ORDER BY ingestion_date DESC, batch_id DESC, payment_type DESC,
                 payment_installments DESC, payment_value DESC
    )
), known_days AS (
    SELECT order_purchase_timestamp::DATE AS day, count(DISTINCT order_id) AS placed,
           count(DISTINCT order_id) FILTER (order_status = 'delivered') AS delivered,
           sum(payment_value) FILTER (order_status = 'delivered') AS paid
    FROM known_orders
    LEFT JOIN known_payments USING (order_id)
    WHERE customer_id IN (
        SELECT customer_id FROM bronze_customers WHERE ingestion_date <= DATE '2023-07-01'
    )
    GROUP BY 1
)
SELECT day, coalesce(placed, 0) AS orders_then, coalesce(total_orders, 0) AS orders_now,
       coalesce(delivered, 0) AS delivered_then, coalesce(orders_delivered, 0) AS delivered_now,
       paid AS payments_then, total_payments AS payments_now
FROM known_days
FULL JOIN mart_sales_daily USING (day)
WHERE day < DATE '2023-07-01'
