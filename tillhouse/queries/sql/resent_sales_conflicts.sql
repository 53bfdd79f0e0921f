SELECT sales_id, r.batch_date, k.batch_date AS first_batch_date,
    concat_ws(',',
        if(r.order_id IS DISTINCT FROM k.order_id, 'order_id', NULL),
        if(r.transaction_ts IS DISTINCT FROM k.transaction_ts, 'transaction_ts', NULL),
        if(r.sales_channel IS DISTINCT FROM k.sales_channel, 'sales_channel', NULL),
        if(r.customer_id IS DISTINCT FROM k.customer_id, 'customer_id', NULL),
        if(r.product_code IS DISTINCT FROM k.product_code, 'product_code', NULL),
        if(r.store_id IS DISTINCT FROM k.store_id, 'store_id', NULL),
        if(r.quantity IS DISTINCT FROM k.quantity, 'quantity', NULL),
        if(r.gross_amount IS DISTINCT FROM k.gross_amount, 'gross_amount', NULL),
        if(r.discount_amount IS DISTINCT FROM k.discount_amount, 'discount_amount', NULL),
        if(r.tax_amount IS DISTINCT FROM k.tax_amount, 'tax_amount', NULL),
        if(r.net_amount IS DISTINCT FROM k.net_amount, 'net_amount', NULL),
        if(r.payment_mode IS DISTINCT FROM k.payment_mode, 'payment_mode', NULL),
        if(r.order_status IS DISTINCT FROM k.order_status, 'order_status', NULL),
        if(r.return_reason IS DISTINCT FROM k.return_reason, 'return_reason', NULL)
    ) AS changed_columns,
    k.order_status AS staged_status, r.order_status AS resent_status,
    r.net_amount - k.net_amount AS net_difference
FROM valid_sales r JOIN kept_sales k USING (sales_id)
WHERE r.is_resent AND changed_columns <> ''
