SELECT order_id, sum(payment_value) AS payment_value FROM silver_payments GROUP BY ALL
