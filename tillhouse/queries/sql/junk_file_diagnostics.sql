WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY record_id) AS record_no
    FROM incoming_records
),
faults AS (
    SELECT file_id, reason AS fault FROM judged_files
    WHERE reason IN ('bad_folder', 'unknown_file', 'unreadable')
    UNION ALL BY NAME
    SELECT file_id, 'missing_column' AS fault,
        unnest([name FOR name IN expected IF NOT list_contains(names, name)]) AS column_name
    FROM judged_files WHERE reason = 'column_mismatch'
    UNION ALL BY NAME
    SELECT file_id, 'extra_column' AS fault, column_name
    FROM (SELECT *, unnest(names) AS column_name FROM judged_files WHERE reason = 'column_mismatch')
    GROUP BY file_id, expected, column_name
    HAVING count(*) > 1 OR NOT list_contains(expected, column_name)
    UNION ALL BY NAME
    SELECT file_id, if(fields IS NULL, 'broken_record', 'long_record') AS fault, record_no,
        len(fields)::INTEGER AS field_count, record_text
    FROM numbered
    JOIN (SELECT DISTINCT text AS record_text, fields FROM csv_rows WHERE NOT is_header)
        USING (record_text)
    JOIN judged_files USING (file_id)
    WHERE reason = 'load_failed' AND (fields IS NULL OR len(fields) > len(names))
)
SELECT file_id, folder, file_name, reason, fault, column_name, record_no, field_count, record_text
FROM faults JOIN judged_files USING (file_id)
