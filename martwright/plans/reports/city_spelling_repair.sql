WITH spellings AS (
    SELECT state, city, count(*) AS uses, trim(strip_accents(city), ' ') AS folded
    FROM (
        SELECT customer_state AS state, customer_city AS city FROM silver_customers
        UNION ALL
        SELECT seller_state, seller_city FROM silver_sellers
    )
    WHERE state IS NOT NULL AND city IS NOT NULL
    GROUP BY state, city
)
-- Two texts are one edit apart if they agree but for at most one character each at one place.
SELECT a.state, a.city, a.uses, a.folded,
       first(b.city ORDER BY b.uses DESC, b.city) AS canonical_city
FROM spellings a
JOIN spellings b ON a.state = b.state AND abs(length(a.folded) - length(b.folded)) <= 1
WHERE list_bool_or(list_transform(
    generate_series(0, length(a.folded)),
    lambda i: left(a.folded, i) = left(b.folded, i) AND list_has_any(
        [substring(a.folded, i + 1), substring(a.folded, i + 2)],
        [substring(b.folded, i + 1), substring(b.folded, i + 2)]
    )
))
GROUP BY 1, 2, 3, 4
