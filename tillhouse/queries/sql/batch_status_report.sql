SELECT batch_id, batch_date, status, started_at, finished_at,
    ((epoch_us(finished_at) - epoch_us(started_at)) * 0.000001)::DECIMAL(18, 6) AS duration_seconds,
    sales_rows_appended, fact_rows_appended, error_message
FROM etl_batch_log
