WITH mended AS (
    SELECT order_id, product_id, seller_id, ingestion_timestamp, ingestion_date, batch_id,
           fields[2] AS item,
           if(regexp_full_match(fields[5], '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d'),
              fields[5][7:10] || '-' || fields[5][4:5] || '-' || fields[5][1:2] || fields[5][11:],
              fields[5]) AS ship_by,
           if(regexp_full_match(fields[6], '\d+,\d+'), replace(fields[6], ',', '.'), fields[6])
               AS amount,
           if(regexp_full_match(fields[7], '\d+,\d+'), replace(fields[7], ',', '.'), fields[7])
               AS freight,
           len(failed_columns) > 0 AS repaired
    FROM screened_items
), candidates AS (
    SELECT order_id, parse_int(item) AS order_item_id, product_id, seller_id,
           parse_time(ship_by) AS shipping_limit_date, parse_double(amount) AS price,
           parse_double(freight) AS freight_value, ingestion_timestamp, repaired,
           ingestion_date, batch_id
    FROM mended
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price > 0 AND freight_value >= 0
      AND (item IS NULL) = (order_item_id IS NULL)
      AND (ship_by IS NULL) = (shipping_limit_date IS NULL)
)
SELECT * EXCLUDE (ingestion_date, batch_id)
FROM candidates
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY ingestion_date DESC, batch_id DESC, product_id DESC, seller_id DESC,
             shipping_limit_date DESC, price DESC, freight_value DESC, ingestion_timestamp DESC,
             repaired
)
