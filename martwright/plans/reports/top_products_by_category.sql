SELECT month, category,
       (row_number() OVER (shelf ORDER BY revenue_cents DESC, product_id))::INTEGER AS product_rank,
       product_id, items, revenue_cents,
       revenue_cents / nullif(sum(revenue_cents) OVER shelf, 0) AS revenue_share
FROM (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, category, product_id,
           count(*) AS items, sum(parse_cents(price))::BIGINT AS revenue_cents
    FROM categorised_items
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY month, category)
QUALIFY product_rank <= 10
