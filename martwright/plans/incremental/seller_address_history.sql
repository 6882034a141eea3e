WITH moves AS (
    SELECT *, [seller_zip_code_prefix, seller_city, seller_state] AS address
    FROM seller_versions
    WHERE seller_id IS NOT NULL
    QUALIFY address IS DISTINCT FROM
        (lag(address) OVER (PARTITION BY seller_id ORDER BY ingestion_date, batch_id))
)
SELECT seller_id, (row_number() OVER history)::INTEGER AS period_no, seller_zip_code_prefix,
       seller_city, seller_state, ingestion_timestamp AS valid_from,
       lead(ingestion_timestamp) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY seller_id ORDER BY ingestion_date, batch_id)
