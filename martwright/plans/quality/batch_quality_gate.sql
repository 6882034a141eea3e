WITH batches AS (
    SELECT dataset, ingestion_date, batch_id, count(*) AS row_count,
           count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM screened_rows
    GROUP BY ALL
)
SELECT b.*, b.invalid_rows / b.row_count AS invalid_share,
       sum(e.invalid_rows) / sum(e.row_count) AS earlier_share,
       10 * b.invalid_rows > b.row_count AND coalesce(
           b.invalid_rows * sum(e.row_count) > 3 * sum(e.invalid_rows) * b.row_count, true
       ) AS alert
FROM batches b
LEFT JOIN batches e
    ON e.dataset = b.dataset AND (e.ingestion_date, e.batch_id) < (b.ingestion_date, b.batch_id)
GROUP BY 1, 2, 3, 4, 5
