-- Each buyer zip prefix that has a position, with its customers.
SELECT zip_prefix, lat, lng, count(*) AS customers
FROM silver_customers
JOIN zip_positions ON zip_prefix = customer_zip_code_prefix
GROUP BY ALL
