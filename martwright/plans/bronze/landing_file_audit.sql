WITH expected AS (
    SELECT export_time, dataset, names, count(DISTINCT file_name) AS files
    FROM (SELECT DISTINCT export_time FROM landing_lines)
    JOIN dataset_columns ON true
    LEFT JOIN landing_lines USING (export_time, dataset)
    GROUP BY ALL
), counts AS (
    SELECT export_time, dataset, files,
           files - count(*) FILTER (record_no = 1 AND header = names) AS changed_headers,
           count(*) FILTER (record_no > 1) AS records,
           count(*) FILTER (len(cells) < len(header)) AS short_records,
           count(*) FILTER (len(cells) > len(header)) AS long_records,
           count(*) FILTER (record_no > 1 AND contains(record, chr(10))) AS multiline_records
    FROM expected
    LEFT JOIN landing_records USING (export_time, dataset)
    GROUP BY export_time, dataset, files
)
SELECT *, bool_and(files > 0) OVER (PARTITION BY export_time) AS export_complete FROM counts
