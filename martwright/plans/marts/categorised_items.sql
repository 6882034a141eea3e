-- The item fact with each product's category, which is empty for an unknown product.
SELECT i.*, coalesce(category, '') AS category
FROM fact_order_items i
LEFT JOIN dim_product p ON i.product_id = p.product_id
