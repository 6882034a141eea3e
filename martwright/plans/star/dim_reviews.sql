SELECT order_id, avg(review_score) AS review_score FROM silver_reviews GROUP BY ALL
