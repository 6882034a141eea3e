-- Each dated order of a known person, with that person's cohort and the months since.
SELECT *,
       date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id))
           ::DATE AS month,
       date_diff('month', month, order_purchase_timestamp::DATE)::INTEGER AS months_passed
FROM fact_orders
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
