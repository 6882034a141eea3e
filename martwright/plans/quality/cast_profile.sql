WITH numbers AS (
    SELECT 'orders' AS dataset, fields,
           [NULL, NULL, NULL, epoch(order_purchase_timestamp), epoch(order_approved_at),
            epoch(order_delivered_carrier_date), epoch(order_delivered_customer_date),
            epoch(order_estimated_delivery_date)] AS parsed
    FROM screened_orders
    UNION ALL
    SELECT 'order_items', fields,
           [NULL, order_item_id, NULL, NULL, epoch(shipping_limit_date), price, freight_value]
    FROM screened_items
    UNION ALL
    SELECT 'order_payments', fields,
           [NULL, payment_sequential, NULL, payment_installments, payment_value]
    FROM screened_payments
    UNION ALL
    SELECT 'order_reviews', fields,
           [NULL, NULL, review_score, NULL, NULL, epoch(review_creation_date),
            epoch(review_answer_timestamp)]
    FROM screened_reviews
    UNION ALL
    SELECT 'products', fields,
           [NULL, NULL, product_name_lenght, product_description_lenght, product_photos_qty,
            product_weight_g, product_length_cm, product_height_cm, product_width_cm]
    FROM screened_products
    UNION ALL
    SELECT 'geolocation', fields, [NULL, geolocation_lat, geolocation_lng]
    FROM screened_geolocation
), typed_columns AS (
    SELECT dataset, names, unnest(positions) AS i
    FROM (VALUES
        ('orders', [4, 5, 6, 7, 8]), ('order_items', [2, 5, 6, 7]), ('order_payments', [2, 4, 5]),
        ('order_reviews', [3, 6, 7]), ('products', [3, 4, 5, 6, 7, 8, 9]), ('geolocation', [2, 3])
    ) AS typed (dataset, positions)
    JOIN dataset_columns USING (dataset)
)
SELECT dataset, names[i] AS column_name, count(fields) - count(fields[i]) AS null_values,
       count(parsed[i]) AS parsed_values, count(fields[i]) - count(parsed[i]) AS failed_values,
       min(parsed[i]) AS min_value, max(parsed[i]) AS max_value
FROM typed_columns
LEFT JOIN numbers USING (dataset)
GROUP BY 1, 2
