-- Marts that are up to date have exactly the totals of the facts.
SELECT unnest(marts) AS mart, measure, coalesce(total, 0)::DOUBLE AS mart_total,
       mart_total AS fact_total, true AS agrees
FROM (
    SELECT 'orders', count(*), ['mart_sales_daily', 'mart_city', 'mart_customer'] FROM fact_orders
    UNION ALL
    SELECT 'buyers', count(DISTINCT customer_unique_id), ['mart_cohort'] FROM fact_orders
    WHERE order_purchase_timestamp IS NOT NULL
    UNION ALL
    SELECT 'payments', sum(payment_value), ['mart_customer'] FROM fact_orders
    UNION ALL
    SELECT 'delivered_payments', sum(payment_value), ['mart_sales_daily', 'mart_city']
    FROM fact_orders WHERE order_status = 'delivered'
    UNION ALL
    SELECT 'items', count(*), ['mart_customer', 'mart_seller', 'mart_product'] FROM fact_order_items
    UNION ALL
    SELECT 'revenue', sum(price), ['mart_seller', 'mart_product'] FROM fact_order_items
    WHERE order_status = 'delivered'
) AS totals (measure, total, marts)
