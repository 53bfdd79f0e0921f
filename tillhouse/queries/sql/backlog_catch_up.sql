SELECT batch_date, 'SUCCESS' AS status, * EXCLUDE (batch_date)
FROM load_counters
WHERE batch_date IS NOT NULL
