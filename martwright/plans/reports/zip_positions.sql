-- The plain mean position of each zip prefix.
SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng
FROM silver_geolocation
GROUP BY ALL
