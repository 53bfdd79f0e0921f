SELECT sales_id, order_id, strftime(sale_date, '%Y%m%d')::INTEGER AS date_key,
    coalesce(customer.customer_id, 'UNKNOWN') AS customer_id,
    coalesce(customer.valid_from, DATE '1900-01-01') AS customer_valid_from,
    coalesce(product.product_code, 'UNKNOWN') AS product_code,
    coalesce(product.valid_from, DATE '1900-01-01') AS product_valid_from,
    coalesce(store.store_id, 'UNKNOWN') AS store_id,
    sales_channel, quantity, COLUMNS('_amount$'), payment_mode, order_status, COLUMNS('^return_'),
    batch_date
FROM keyed_lines
