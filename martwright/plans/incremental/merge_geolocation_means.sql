SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng, geolocation_city, geolocation_state,
       count(*) AS points
FROM screened_geolocation
WHERE is_valid
GROUP BY ALL
