SELECT * FROM dim_reviews r
WHERE (SELECT count(DISTINCT product_id) <= 1 FROM fact_order_items i WHERE i.order_id = r.order_id)
