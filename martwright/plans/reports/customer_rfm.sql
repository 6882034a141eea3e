WITH persons AS (
    SELECT customer_unique_id,
           (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))
               ::INTEGER AS recency_days,
           count(*) AS orders, coalesce(sum(parse_cents(payment_value)), 0)::BIGINT AS spent_cents
    FROM cohort_orders
    GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent_cents) - 1) // count(*) OVER ())::INTEGER
           AS monetary_score
FROM persons
