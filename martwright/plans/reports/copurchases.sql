-- For every two products, in both directions and each with itself, the orders that hold both.
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM silver_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
FROM baskets a
JOIN baskets b USING (order_id)
GROUP BY ALL
