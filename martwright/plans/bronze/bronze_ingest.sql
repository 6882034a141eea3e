SELECT dataset,
       list_transform(names, lambda name: cells[list_position(header, name)]) AS fields,
       export_time AS ingestion_timestamp, export_time::DATE AS ingestion_date,
       strftime(export_time, '%Y%m%d%H%M%S')::BIGINT AS batch_id,
       dataset || '_dataset' AS source_file
FROM landing_records
JOIN dataset_columns USING (dataset)
WHERE record_no > 1
