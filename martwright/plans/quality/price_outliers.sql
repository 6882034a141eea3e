SELECT order_id, order_item_id, product_id, price,
       median(price) OVER product AS median_price, count(*) OVER product AS product_items,
       if(price > median_price, 'high', 'low') AS direction
FROM silver_items
WINDOW product AS (PARTITION BY product_id)
QUALIFY product_items >= 5 AND (price > 4 * median_price OR price < median_price / 4)
