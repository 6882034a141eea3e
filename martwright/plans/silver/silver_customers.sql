SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       lower(b.customer_city) AS customer_city, upper(b.customer_state) AS customer_state,
       ingestion_timestamp
FROM bronze_customers b
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ingestion_date DESC, batch_id DESC, customer_unique_id DESC,
             customer_zip_code_prefix DESC, lower(b.customer_city) DESC,
             upper(b.customer_state) DESC, ingestion_timestamp DESC
)
