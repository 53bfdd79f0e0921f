SELECT folder, file_name, if(reason IS NULL, 'processed', 'junk') AS outcome, reason,
    count(*) FILTER (reason IS NULL AND record_text <> '') AS rows_loaded
FROM judged_files LEFT JOIN incoming_records USING (file_id)
GROUP BY file_id, folder, file_name, reason
