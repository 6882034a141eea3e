SELECT c.* EXCLUDE (ingestion_date, batch_id),
       (
           SELECT first(s.batch_id ORDER BY s.ingestion_date, s.batch_id)
           FROM screened_items s
           WHERE is_valid AND s.order_id = c.order_id
             AND s.order_item_id IS NOT DISTINCT FROM c.order_item_id
       ) AS first_batch_id,
       batch_id
FROM current_items c
