SELECT least(greatest(days, -14), 14)::INTEGER AS days_late, count(*) AS orders,
       count(review_score) AS reviewed_orders, count(*) FILTER (review_score <= 2) AS low_orders,
       avg(review_score) AS avg_review_score
FROM (
    SELECT *, order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS days
    FROM dim_delivery
    LEFT JOIN dim_reviews USING (order_id)
)
WHERE days IS NOT NULL
GROUP BY ALL
