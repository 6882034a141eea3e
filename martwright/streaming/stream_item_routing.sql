SELECT batch_id,
       CASE WHEN len(failed_columns) > 0 THEN 'quarantined'
            WHEN len(failed_rules) > 0 THEN 'rejected'
            ELSE 'accepted' END AS route,
       count(*) AS row_count, sum(price) FILTER (is_valid) AS total_price
FROM screened_items
GROUP BY ALL
