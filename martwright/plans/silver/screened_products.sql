-- Every bronze product with its typed values and the columns, if any, that do not parse.
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
       title AS product_name_lenght, description AS product_description_lenght,
       photos AS product_photos_qty, grams AS product_weight_g, length_cm AS product_length_cm,
       height_cm AS product_height_cm, width_cm AS product_width_cm,
       ingestion_timestamp, ingestion_date, batch_id, fields,
       list_filter([
           if(fields[3] IS NOT NULL AND title IS NULL, 'product_name_lenght', NULL),
           if(fields[4] IS NOT NULL AND description IS NULL, 'product_description_lenght', NULL),
           if(fields[5] IS NOT NULL AND photos IS NULL, 'product_photos_qty', NULL),
           if(fields[6] IS NOT NULL AND grams IS NULL, 'product_weight_g', NULL),
           if(fields[7] IS NOT NULL AND length_cm IS NULL, 'product_length_cm', NULL),
           if(fields[8] IS NOT NULL AND height_cm IS NULL, 'product_height_cm', NULL),
           if(fields[9] IS NOT NULL AND width_cm IS NULL, 'product_width_cm', NULL)
       ], lambda name: name IS NOT NULL) AS failed_columns,
       []::VARCHAR[] AS failed_rules,
       len(failed_columns) = 0 AS is_valid
FROM (
    SELECT product_id, product_category_name, ingestion_timestamp, ingestion_date, batch_id,
           [product_id, product_category_name, product_name_lenght, product_description_lenght,
            product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
            product_width_cm] AS fields,
           parse_int(product_name_lenght) AS title,
           parse_int(product_description_lenght) AS description,
           parse_int(product_photos_qty) AS photos,
           parse_int(product_weight_g) AS grams,
           parse_int(product_length_cm) AS length_cm,
           parse_int(product_height_cm) AS height_cm,
           parse_int(product_width_cm) AS width_cm
    FROM bronze_products
)
