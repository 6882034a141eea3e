WITH kept AS (
    SELECT * FROM order_versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY ingestion_date DESC, batch_id DESC
    )
)
SELECT order_id, last(s.batch_id ORDER BY s.ingestion_date, s.batch_id) AS newest_batch_id,
       k.batch_id AS kept_batch_id, k.order_status AS kept_status, count(*) AS refused_rows
FROM screened_orders s
LEFT JOIN kept k USING (order_id)
WHERE order_id IS NOT NULL
  AND (k.batch_id IS NULL OR (s.ingestion_date, s.batch_id) > (k.ingestion_date, k.batch_id))
GROUP BY ALL
