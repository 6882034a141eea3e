WITH compared AS (
    SELECT order_id, ingestion_date, batch_id,
           [customer_id, order_status, order_purchase_timestamp::VARCHAR,
            order_approved_at::VARCHAR, order_delivered_carrier_date::VARCHAR,
            order_delivered_customer_date::VARCHAR, order_estimated_delivery_date::VARCHAR] AS now,
           lag(now) OVER (PARTITION BY order_id ORDER BY ingestion_date, batch_id) AS earlier,
           (SELECT names[2:] FROM dataset_columns WHERE dataset = 'orders') AS names
    FROM order_versions
)
SELECT order_id, ingestion_date, batch_id, if(earlier IS NULL, 'insert', 'update') AS change_type,
       list_filter(
           names, lambda name, i: earlier IS NOT NULL AND now[i] IS DISTINCT FROM earlier[i]
       ) AS changed_columns,
       earlier[2] AS old_status, now[2] AS new_status
FROM compared
WHERE now IS DISTINCT FROM earlier
