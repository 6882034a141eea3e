-- Every CSV record of the archived files, headers included, as a list of its values.
WITH files AS (
    SELECT dataset, export_time, file_name,
           regexp_extract_all(
               string_agg(line_text, chr(10) ORDER BY line_no), '(?:"[^"]*"|[^"\n])+'
           ) AS records
    FROM landing_lines
    GROUP BY ALL
), records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record,
           generate_subscripts(records, 1) AS record_no
    FROM files
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
    ) AS cells
    FROM records
)
SELECT *, arg_min(cells, record_no) OVER (PARTITION BY dataset, export_time, file_name) AS header
FROM split
