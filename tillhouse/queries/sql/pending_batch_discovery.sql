SELECT folder, batch_date,
    if(batch_date IS NULL, NULL, row_number() OVER (ORDER BY batch_date))::INTEGER AS run_order,
    count(DISTINCT file_id) AS csv_files,
    count(DISTINCT file_id) FILTER (expected IS NOT NULL) AS feed_files,
    count(record_id) AS records
FROM judged_files LEFT JOIN incoming_records USING (file_id)
GROUP BY folder, batch_date
