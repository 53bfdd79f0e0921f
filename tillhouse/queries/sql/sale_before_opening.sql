SELECT sales_id, transaction_ts, store_id, opening_date,
    if(t_ts::DATE < opening_date, 'before_opening', 'future') AS problem
FROM sales_read JOIN latest_stores USING (store_id)
WHERE t_ts::DATE < opening_date OR t_ts::DATE > DATE '2025-12-31'
