SELECT * EXCLUDE (batch_date, load_day, first_load_day) FROM latest_stores
UNION ALL BY NAME
SELECT 'UNKNOWN' AS store_id, 'Unknown Store' AS store_name
