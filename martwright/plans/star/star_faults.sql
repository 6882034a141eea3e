-- Every star row with its key and the warehouse constraints that it breaks, as 'column kind'.
SELECT table_name, row_key, list_filter(checks, lambda fault: fault IS NOT NULL) AS faults
FROM (
    SELECT 'dim_customer', [customer_unique_id], [
        if(customer_unique_id IS NULL, 'customer_unique_id null', NULL)]
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', [product_id], [
        if(product_id IS NULL, 'product_id null', NULL),
        if(category IS NULL, 'category null', NULL)]
    FROM dim_product
    UNION ALL
    SELECT 'dim_seller', [seller_id], [
        if(seller_id IS NULL, 'seller_id null', NULL),
        if(seller_city IS NULL, 'seller_city null', NULL),
        if(seller_state IS NULL, 'seller_state null', NULL)]
    FROM dim_seller
    UNION ALL
    SELECT 'dim_location', [city, state], [
        if(city IS NULL, 'city null', NULL),
        if(state IS NULL, 'state null', NULL)]
    FROM dim_location
    UNION ALL
    SELECT 'dim_delivery', [order_id], [
        if(order_id IS NULL, 'order_id null', NULL),
        if(order_purchase_timestamp IS NULL, 'order_purchase_timestamp null', NULL),
        if(is_delivery_date_missing IS NULL, 'is_delivery_date_missing null', NULL),
        if(delivery_days NOT BETWEEN 0 AND 65535, 'delivery_days range', NULL)]
    FROM dim_delivery
    UNION ALL
    SELECT 'dim_reviews', [order_id], [if(order_id IS NULL, 'order_id null', NULL)]
    FROM dim_reviews
    UNION ALL
    SELECT 'fact_order_items', [order_id, order_item_id::VARCHAR], [
        if(order_id IS NULL, 'order_id null', NULL),
        if(order_item_id IS NULL, 'order_item_id null', NULL),
        if(order_item_id NOT BETWEEN 0 AND 65535, 'order_item_id range', NULL),
        if(order_purchase_timestamp IS NULL, 'order_purchase_timestamp null', NULL),
        if(order_status IS NULL, 'order_status null', NULL),
        if(customer_unique_id IS NULL, 'customer_unique_id null', NULL),
        if(customer_city IS NULL, 'customer_city null', NULL),
        if(customer_state IS NULL, 'customer_state null', NULL),
        if(product_id IS NULL, 'product_id null', NULL),
        if(seller_id IS NULL, 'seller_id null', NULL),
        if(price IS NULL, 'price null', NULL),
        if(freight_value IS NULL, 'freight_value null', NULL)]
    FROM fact_order_items
    UNION ALL
    SELECT 'fact_orders', [order_id], [
        if(order_id IS NULL, 'order_id null', NULL),
        if(order_purchase_timestamp IS NULL, 'order_purchase_timestamp null', NULL),
        if(customer_unique_id IS NULL, 'customer_unique_id null', NULL),
        if(customer_city IS NULL, 'customer_city null', NULL),
        if(customer_state IS NULL, 'customer_state null', NULL),
        if(order_status IS NULL, 'order_status null', NULL)]
    FROM fact_orders
) AS checked (table_name, row_key, checks)
