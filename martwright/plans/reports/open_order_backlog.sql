WITH live AS (
    SELECT *, max(order_purchase_timestamp::DATE) OVER () AS last_day
    FROM orders_enriched
    WHERE order_purchase_timestamp IS NOT NULL AND is_delivery_date_missing IS NOT TRUE
      AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), open_days AS (
    SELECT *, unnest(generate_series(
        order_purchase_timestamp::DATE,
        least(order_delivered_customer_date::DATE - 1, last_day),
        INTERVAL 1 DAY
    ))::DATE AS day
    FROM live
)
SELECT customer_state AS state, day, count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < day) AS overdue_orders
FROM open_days
GROUP BY 1, 2
