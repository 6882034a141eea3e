WITH buyers AS (
    SELECT o.*, coalesce(canonical_city, customer_city) AS city, customer_state AS state
    FROM fact_orders o
    LEFT JOIN city_spelling_repair r ON r.city = customer_city AND r.state = customer_state
), shops AS (
    SELECT canonical_city AS city, state, count(seller_id) AS sellers
    FROM dim_seller
    JOIN city_spelling_repair r ON r.city = seller_city AND r.state = seller_state
    GROUP BY ALL
)
SELECT city, state, count(*) AS total_orders,
       sum(payment_value) FILTER (order_status = 'delivered') AS total_payments,
       avg(payment_value) FILTER (order_status = 'delivered') AS avg_payments,
       count(DISTINCT customer_unique_id) AS total_customers,
       avg(review_score) AS avg_review_score, avg(delivery_days) AS avg_delivery_days,
       median(delivery_days) AS median_delivery_days,
       100 * count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date)
           / count(*) AS late_delivery_rate,
       coalesce(any_value(sellers), 0) AS sellers_in_city
FROM buyers
LEFT JOIN dim_delivery USING (order_id)
LEFT JOIN shops USING (city, state)
GROUP BY city, state
