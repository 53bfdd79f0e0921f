WITH files AS (
    SELECT file_id, modified_at, replace(file_name, '.csv', '') AS feed,
        bool_and(ifnull(len(fields) BETWEEN if(is_header, len(expected), 1) AND len(expected), false))
            AS is_fit,
        count(*) FILTER (len(fields) < len(expected)) AS short_records,
        [
            count(*) - 1,
            sum(if(is_header, 0, len(expected) - len([1 FOR field IN fields IF field <> '']))),
            sum(if(is_header, 0, length(array_to_string(fields, ''))))
        ]::BIGINT[] AS sizes
    FROM incoming_files JOIN feed_files USING (file_name) JOIN csv_rows USING (file_id)
    GROUP BY file_id, modified_at, file_name
),
reloaded AS (
    SELECT *, ifnull(last_value(if(is_fit, sizes, NULL) IGNORE NULLS) OVER so_far, [0, 0, 0]) AS held
    FROM files
    WINDOW so_far AS (PARTITION BY feed ORDER BY modified_at, file_id)
)
SELECT file_id, feed, if(is_fit, 'loaded', 'refused') AS status,
    if(is_fit, short_records, 0) AS short_records,
    held[1] AS table_rows, held[2] AS null_cells, held[3] AS total_chars
FROM reloaded
