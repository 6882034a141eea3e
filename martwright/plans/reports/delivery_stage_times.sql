WITH durations AS (
    SELECT customer_state AS state, date_trunc('month', d.order_purchase_timestamp)::DATE AS month,
           unnest(['approval', 'dispatch', 'transit']) AS stage,
           unnest([
               date_diff('second', d.order_purchase_timestamp, order_approved_at),
               date_diff('second', order_approved_at, order_delivered_carrier_date),
               date_diff('second', order_delivered_carrier_date, order_delivered_customer_date)
           ]) AS took
    FROM fact_orders
    JOIN dim_delivery d USING (order_id)
)
SELECT state, month, stage, count(*) AS orders, avg(took) AS avg_seconds,
       list(took ORDER BY took)[ceil(count(*) / 2)::BIGINT] AS median_seconds,
       list(took ORDER BY took)[ceil(9 * count(*) / 10)::BIGINT] AS p90_seconds
FROM durations
WHERE took >= 0 AND month IS NOT NULL
GROUP BY 1, 2, 3
