SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*) AS total_orders
FROM fact_orders
GROUP BY ALL
