SELECT grouping(month, state, category)::INTEGER AS totalled, month, state, category,
       count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers, sum(price) AS revenue,
       sum(freight_value) AS freight
FROM (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_state AS state
    FROM categorised_items
    WHERE order_status = 'delivered'
)
GROUP BY CUBE (month, state, category)
HAVING count(*) > 0
