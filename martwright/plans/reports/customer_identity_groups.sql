WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.customer_unique_id AS one, b.customer_unique_id AS other
    FROM bronze_customers a
    JOIN bronze_customers b USING (customer_id)
    WHERE a.customer_unique_id <> b.customer_unique_id
), reached AS (
    SELECT customer_unique_id, customer_unique_id AS origin
    FROM bronze_customers
    WHERE customer_unique_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_unique_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_unique_id, min(origin) AS group_id FROM reached GROUP BY ALL)
