WITH dated AS (
    SELECT *, order_purchase_timestamp::DATE AS bought
    FROM fact_orders
    WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL
), calendar AS (
    SELECT state, unnest(
        (SELECT generate_series(min(bought), max(bought), INTERVAL 1 DAY) FROM dated)
    )::DATE AS day
    FROM (SELECT DISTINCT customer_state AS state FROM dated)
)
SELECT state, day, count(*) FILTER (bought = day) AS orders,
       count(*) FILTER (bought > day - 7) AS orders_7d,
       coalesce(sum(payment_value) FILTER (bought > day - 7 AND order_status = 'delivered'), 0)
           AS payments_7d,
       count(DISTINCT customer_unique_id) AS customers_28d
FROM calendar
LEFT JOIN dated ON customer_state = state AND bought BETWEEN day - 27 AND day
GROUP BY state, day
