SELECT feed, column_name, count(*) AS total_rows, count(*) - count(nullif(value, '')) AS blank_rows
FROM raw_cells
GROUP BY ALL
