SELECT p.*, a.orders_both AS orders_a, b.orders_both AS orders_b,
       p.orders_both / orders_a AS confidence,
       p.orders_both * (SELECT count(DISTINCT order_id) FROM silver_items) / (orders_a * orders_b)
           AS lift
FROM copurchases p
JOIN copurchases a ON a.product_a = p.product_a AND a.product_b = p.product_a
JOIN copurchases b ON b.product_a = p.product_b AND b.product_b = p.product_b
WHERE p.product_a < p.product_b AND p.orders_both >= 2
