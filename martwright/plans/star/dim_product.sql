SELECT product_id, product_category_name AS category FROM silver_products
