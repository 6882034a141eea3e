-- The row that each batch on its own would keep for a seller.
SELECT seller_id, seller_zip_code_prefix, lower(b.seller_city) AS seller_city,
       upper(b.seller_state) AS seller_state, ingestion_timestamp, ingestion_date, batch_id
FROM bronze_sellers b
QUALIFY 1 = row_number() OVER (
    PARTITION BY seller_id, ingestion_date, batch_id
    ORDER BY seller_zip_code_prefix DESC, lower(b.seller_city) DESC, upper(b.seller_state) DESC,
             ingestion_timestamp DESC
)
