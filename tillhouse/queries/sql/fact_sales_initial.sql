SELECT sales_id, order_id, strftime(sale_date, '%Y%m%d')::INTEGER AS date_key,
    coalesce(customer.customer_id, 'UNKNOWN') AS customer_id,
    coalesce(product.product_code, 'UNKNOWN') AS product_code,
    coalesce(store.store_id, 'UNKNOWN') AS store_id,
    sales_channel, quantity, COLUMNS('_amount$'), payment_mode, order_status, COLUMNS('^return_')
FROM keyed_lines
WHERE batch_date IS NULL
