SELECT *, paid_cents - due_cents AS difference_cents,
       CASE WHEN due_cents IS NULL THEN 'no_items'
            WHEN paid_cents IS NULL THEN 'no_payment'
            WHEN difference_cents > 0 THEN 'overpaid'
            WHEN difference_cents < 0 THEN 'underpaid'
            ELSE 'settled' END AS outcome
FROM (
    SELECT order_id,
           (
               SELECT sum(parse_cents(price) + parse_cents(freight_value))
               FROM silver_items i WHERE i.order_id = o.order_id
           )::BIGINT AS due_cents,
           (
               SELECT sum(parse_cents(payment_value))
               FROM silver_payments p WHERE p.order_id = o.order_id
           )::BIGINT AS paid_cents
    FROM silver_orders o
)
