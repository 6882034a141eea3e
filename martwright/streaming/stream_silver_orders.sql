-- However the rows arrive, the table equals a full rebuild.
SELECT * FROM silver_orders
