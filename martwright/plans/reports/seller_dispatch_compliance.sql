SELECT seller_id, date_trunc('month', shipping_limit_date)::DATE AS month, count(*) AS items,
       count(order_delivered_carrier_date) AS dispatched_items,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_items,
       100 * late_items / nullif(dispatched_items, 0) AS late_rate,
       avg(date_diff('second', shipping_limit_date, order_delivered_carrier_date) / 3600)
           FILTER (order_delivered_carrier_date > shipping_limit_date) AS avg_hours_late
FROM silver_items
JOIN silver_orders USING (order_id)
WHERE seller_id IS NOT NULL AND shipping_limit_date IS NOT NULL
GROUP BY 1, 2
