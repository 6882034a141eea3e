WITH checks AS (
    SELECT order_id, day, order_status,
           coalesce(order_estimated_delivery_date::DATE < day, false)
               AND order_delivered_customer_date IS NULL
               AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
               AS overdue
    FROM (SELECT DISTINCT ingestion_date AS day FROM bronze_orders)
    JOIN order_versions ON ingestion_date <= day
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, day ORDER BY ingestion_date DESC, batch_id DESC
    )
), alerts AS (
    SELECT order_id, min(day) AS alerted_on, first(order_status ORDER BY day) AS status_at_alert
    FROM checks
    WHERE overdue
    GROUP BY ALL
)
SELECT *, (
    SELECT min(day) FROM checks c WHERE c.order_id = a.order_id AND day > alerted_on AND NOT overdue
) AS cleared_on
FROM alerts a
