SELECT table_name, split_part(fault, ' ', 1) AS column_name, split_part(fault, ' ', 2) AS kind,
       count(*) AS violations
FROM (SELECT table_name, unnest(faults) AS fault FROM star_faults)
GROUP BY ALL
