SELECT month, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(payment_value) AS total_value, total_value / any_value(month_value) AS value_share,
       avg(payment_installments) AS avg_installments
FROM (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month,
           sum(payment_value) OVER (PARTITION BY month) AS month_value
    FROM silver_payments
    JOIN silver_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
GROUP BY 1, 2
