WITH records AS (
    SELECT batch_date,
        map(names, list_resize([nullif(field, '') FOR field IN fields], len(names))) AS field
    FROM judged_files JOIN csv_rows USING (file_id)
    WHERE reason IS NULL AND file_name = 'sales_transaction.csv' AND NOT is_header
)
SELECT batch_date, field['sales_id'] AS sales_id, field['order_id'] AS order_id,
    field['transaction_ts'] AS transaction_ts, field['sales_channel'] AS sales_channel,
    field['customer_id'] AS customer_id, field['product_code'] AS product_code,
    field['store_id'] AS store_id, field['quantity'] AS quantity,
    field['gross_amount'] AS gross_amount, field['discount_amount'] AS discount_amount,
    field['tax_amount'] AS tax_amount, field['net_amount'] AS net_amount,
    field['payment_mode'] AS payment_mode, field['order_status'] AS order_status,
    field['return_reason'] AS return_reason
FROM records
