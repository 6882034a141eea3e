SELECT * EXCLUDE (ingestion_date, batch_id, fields, failed_columns, failed_rules, is_valid)
FROM screened_products
WHERE is_valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY ingestion_date DESC, batch_id DESC, product_category_name DESC,
             product_name_lenght DESC, product_description_lenght DESC, product_photos_qty DESC,
             product_weight_g DESC, product_length_cm DESC, product_height_cm DESC,
             product_width_cm DESC, ingestion_timestamp DESC
)
