SELECT ingestion_date, batch_id, count(*) AS rows_before,
       CASE WHEN ingestion_date >= DATE '2023-12-01' THEN count(*)
            ELSE count(*) FILTER (NOT is_valid) + (
                SELECT count(*) FROM current_items c
                WHERE c.ingestion_date = s.ingestion_date AND c.batch_id = s.batch_id
            )
       END AS rows_after
FROM screened_items s
GROUP BY 1, 2
