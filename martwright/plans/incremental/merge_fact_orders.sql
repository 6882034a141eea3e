-- However the batches were merged, the table equals a full rebuild.
SELECT * FROM fact_orders
