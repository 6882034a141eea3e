SELECT order_id, order_item_id, seller_zip_code_prefix AS seller_zip,
       customer_zip_code_prefix AS customer_zip,
       CASE WHEN a.zip_prefix = b.zip_prefix THEN 0
            WHEN a.zip_prefix <> b.zip_prefix THEN 2 * 6371 * asin(sqrt(least(1,
                sin(radians(b.lat - a.lat) / 2) ** 2
                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
            )))
       END AS distance_km,
       freight_value / nullif(distance_km, 0) AS freight_per_km
FROM silver_items
JOIN orders_enriched USING (order_id)
LEFT JOIN silver_sellers USING (seller_id)
LEFT JOIN zip_positions a ON a.zip_prefix = seller_zip_code_prefix
LEFT JOIN zip_positions b ON b.zip_prefix = customer_zip_code_prefix
