SELECT mart, row_count, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT 'mart_sales_daily', count(*), sum(total_orders) FROM mart_sales_daily
    UNION ALL SELECT 'mart_seller', count(*), sum(items_ordered) FROM mart_seller
    UNION ALL SELECT 'mart_customer', count(*), sum(total_orders) FROM mart_customer
    UNION ALL SELECT 'mart_product', count(*), sum(total_orders) FROM mart_product
    UNION ALL SELECT 'mart_city', count(*), sum(total_orders) FROM mart_city
    UNION ALL SELECT 'mart_cohort', count(*), sum(active_users) FROM mart_cohort
) AS marts (mart, row_count, total)
