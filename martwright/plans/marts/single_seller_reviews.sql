SELECT * FROM dim_reviews r
WHERE (
    SELECT count(*) <= 1 OR count(DISTINCT seller_id) = 1
    FROM fact_order_items i
    WHERE i.order_id = r.order_id
)
