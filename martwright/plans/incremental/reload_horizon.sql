WITH versions AS (
    SELECT 'orders' AS dataset, order_id AS link, '' AS part, ingestion_date, batch_id,
           first((customer_id, order_status, order_purchase_timestamp)::VARCHAR
                 ORDER BY customer_id DESC, order_status DESC, order_purchase_timestamp DESC) AS said
    FROM screened_orders WHERE is_valid GROUP BY ALL
    UNION ALL
    SELECT 'order_items', order_id, order_item_id::VARCHAR, ingestion_date, batch_id,
           first((product_id, seller_id, shipping_limit_date, price, freight_value)::VARCHAR
                 ORDER BY product_id DESC, seller_id DESC, shipping_limit_date DESC, price DESC,
                          freight_value DESC)
    FROM screened_items WHERE is_valid GROUP BY ALL
    UNION ALL
    SELECT 'order_payments', order_id, payment_sequential::VARCHAR, ingestion_date, batch_id,
           first((payment_type, payment_installments, payment_value)::VARCHAR
                 ORDER BY payment_type DESC, payment_installments DESC, payment_value DESC)
    FROM screened_payments WHERE is_valid GROUP BY ALL
    UNION ALL
    SELECT 'order_reviews', order_id, review_id, ingestion_date, batch_id, max(review_score)::VARCHAR
    FROM screened_reviews WHERE is_valid GROUP BY ALL
    UNION ALL
    SELECT 'customers', customer_id, '', ingestion_date, batch_id,
           first((customer_unique_id, customer_zip_code_prefix, lower(customer_city),
                  upper(customer_state))::VARCHAR
                 ORDER BY customer_unique_id DESC, customer_zip_code_prefix DESC,
                          lower(customer_city) DESC, upper(customer_state) DESC)
    FROM bronze_customers GROUP BY ALL
), changed AS (
    SELECT * FROM versions
    QUALIFY said IS DISTINCT FROM
        lag(said) OVER (PARTITION BY dataset, link, part ORDER BY ingestion_date, batch_id)
), dated AS (
    SELECT * FROM changed JOIN silver_orders ON link = order_id WHERE dataset <> 'customers'
    UNION ALL
    SELECT * FROM changed JOIN silver_orders ON link = customer_id WHERE dataset = 'customers'
)
SELECT dataset,
       date_diff('month', order_purchase_timestamp::DATE, ingestion_date)::INTEGER AS months_back,
       count(*) AS versions,
       sum(count(*)) OVER (PARTITION BY dataset ORDER BY months_back)
           / sum(count(*)) OVER (PARTITION BY dataset) AS covered_share
FROM dated
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY dataset, months_back
