SELECT dataset, batch_id, count(*) AS records,
       sum(len(fields) - list_count(fields))::BIGINT AS null_values,
       coalesce(sum(list_sum(list_transform(fields, lambda text: length(text)))), 0)::BIGINT
           AS characters
FROM bronze_ingest
GROUP BY 1, 2
