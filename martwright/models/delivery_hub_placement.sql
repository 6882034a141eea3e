WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY zip_prefix) - 1 AS number, count(*) OVER () AS prefixes
    FROM zip_demand
), sites AS (
    SELECT 0 AS iteration, hub::INTEGER AS hub, lat AS hub_lat, lng AS hub_lng
    FROM range(12) AS hubs (hub)
    JOIN numbered ON number = hub * prefixes // 12
    UNION ALL
    SELECT iteration + 1, hub,
           coalesce(sum(lat * customers) FILTER (nearest) / sum(customers) FILTER (nearest), hub_lat),
           coalesce(sum(lng * customers) FILTER (nearest) / sum(customers) FILTER (nearest), hub_lng)
    FROM (
        SELECT *, 1 = row_number() OVER (
            PARTITION BY zip_prefix ORDER BY (lat - hub_lat) ** 2 + (lng - hub_lng) ** 2, hub
        ) AS nearest
        FROM sites
        JOIN numbered ON iteration < 20
    )
    GROUP BY iteration, hub, hub_lat, hub_lng
)
SELECT zip_prefix, customers, hub, hub_lat, hub_lng
FROM sites
JOIN numbered ON iteration = 20
QUALIFY 1 = row_number() OVER (
    PARTITION BY zip_prefix ORDER BY (lat - hub_lat) ** 2 + (lng - hub_lng) ** 2, hub
)
