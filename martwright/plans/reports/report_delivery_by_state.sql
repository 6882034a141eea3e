SELECT customer_state AS state, count(*) AS delivered_orders,
       avg(delivery_days) AS avg_delivery_days
FROM fact_orders
JOIN dim_delivery USING (order_id)
GROUP BY ALL
