SELECT order_id, order_item_id, i.seller_id, period_no, seller_zip_code_prefix, seller_city,
       seller_state
FROM fact_order_items i
LEFT JOIN seller_address_history h
    ON h.seller_id = i.seller_id AND (period_no = 1 OR valid_from <= order_purchase_timestamp)
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY period_no DESC) = 1
