WITH intake AS (
    SELECT DISTINCT order_id, order_purchase_timestamp
    FROM screened_orders
    WHERE is_valid AND ingestion_timestamp <= order_purchase_timestamp + INTERVAL 45 DAYS
)
SELECT time_bucket(INTERVAL 6 HOURS, order_purchase_timestamp) - to_hours(back) AS window_start,
       window_start + INTERVAL 24 HOURS AS window_end, count(*) AS orders
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM intake)
GROUP BY 1
