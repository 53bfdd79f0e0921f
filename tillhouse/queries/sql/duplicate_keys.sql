SELECT column_name, value AS key_value, count(*) AS n,
    count(DISTINCT coalesce(batch_date, DATE '-infinity')) AS num_loads
FROM raw_cells
WHERE column_name = 'sales_id' OR (
    feed <> 'sales_transaction'
    AND column_name IN ('store_id', 'product_code', 'customer_id', 'customer_sk')
)
GROUP BY ALL
HAVING n > 1
