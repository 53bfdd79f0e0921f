SELECT * EXCLUDE (batch_date, load_day, first_load_day), batch_date AS last_batch_date
FROM latest_stores
