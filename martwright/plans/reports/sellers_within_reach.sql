SELECT zip_prefix, customers, count(*) FILTER (km <= 50) AS sellers_in_reach,
       min(km) FILTER (km <= 50) AS nearest_km
FROM (
    SELECT a.*, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
    ))) AS km
    FROM zip_demand a
    LEFT JOIN (
        SELECT * FROM silver_sellers
        JOIN zip_positions ON zip_prefix = seller_zip_code_prefix
        WHERE seller_id IS NOT NULL
    ) b ON true
)
GROUP BY ALL
