WITH placed AS (
    SELECT order_id, min(ingestion_timestamp) AS order_seen
    FROM screened_orders
    WHERE is_valid
    GROUP BY ALL
), paid AS (
    SELECT order_id, min(ingestion_timestamp) AS payment_seen,
           count(DISTINCT [payment_sequential]) AS positions
    FROM screened_payments
    WHERE is_valid AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, order_seen, payment_seen, coalesce(positions, 0) AS payments,
       CASE WHEN payment_seen IS NULL THEN 'unpaid'
            WHEN order_seen IS NULL THEN 'no_order'
            WHEN payment_seen BETWEEN order_seen - INTERVAL 45 DAYS
                                  AND order_seen + INTERVAL 45 DAYS THEN 'matched'
            ELSE 'delayed' END AS outcome
FROM placed
FULL JOIN paid USING (order_id)
