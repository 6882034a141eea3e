WITH RECURSIVE edges AS MATERIALIZED (
    SELECT product_a, product_b,
           orders_both / sum(orders_both) OVER (PARTITION BY product_a) AS share,
           count(DISTINCT product_a) OVER () AS products
    FROM copurchases
    WHERE product_a <> product_b
), scores AS (
    SELECT 0 AS iteration, product_a AS product_id, count(*) AS neighbours, 1 / products AS score
    FROM edges
    GROUP BY product_a, products
    UNION ALL
    SELECT iteration + 1, product_b, count(*), 0.15 / products + 0.85 * sum(score * share)
    FROM scores
    JOIN edges ON product_a = product_id
    WHERE iteration < 20
    GROUP BY iteration, product_b, products
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 20
