SELECT category, count(*) AS items,
       100 * count(*) FILTER (order_status = 'canceled') / count(*) AS cancellation_rate
FROM categorised_items
GROUP BY ALL
