WITH cohorts AS (
    SELECT month, cohort_size,
           (SELECT max(order_purchase_timestamp)::DATE FROM cohort_orders) AS latest
    FROM mart_cohort
    WHERE months_passed = 0
), grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', month, latest)))::INTEGER AS age
    FROM cohorts
)
SELECT month, age AS months_passed, cohort_size,
       coalesce(sum(payment_value) FILTER (o.months_passed = age), 0) AS revenue,
       coalesce(sum(payment_value) FILTER (o.months_passed <= age), 0) AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_customer
FROM grid
LEFT JOIN (SELECT * FROM cohort_orders WHERE order_status = 'delivered') o USING (month)
GROUP BY month, age, cohort_size
