WITH fields (batch_date, column_name, text, has_form, fits) AS (
    SELECT batch_date, 'sales_id', sales_id,
        sales_id SIMILAR TO '\d+', t_id IS NOT NULL FROM sales_read
    UNION ALL SELECT batch_date, 'transaction_ts', transaction_ts,
        transaction_ts SIMILAR TO '(?s)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d.*',
        t_ts IS NOT NULL FROM sales_read
    UNION ALL SELECT batch_date, 'quantity', quantity,
        quantity SIMILAR TO '\d+', t_quantity IS NOT NULL FROM sales_read
    UNION ALL SELECT batch_date, 'gross_amount', gross_amount,
        gross_amount SIMILAR TO '\d+(\.\d+)?', t_gross IS NOT NULL FROM sales_read
    UNION ALL SELECT batch_date, 'discount_amount', discount_amount,
        discount_amount SIMILAR TO '\d+(\.\d+)?', t_discount IS NOT NULL FROM sales_read
    UNION ALL SELECT batch_date, 'tax_amount', tax_amount,
        tax_amount SIMILAR TO '\d+(\.\d+)?', t_tax IS NOT NULL FROM sales_read
    UNION ALL SELECT batch_date, 'net_amount', net_amount,
        net_amount SIMILAR TO '\d+(\.\d+)?', t_net IS NOT NULL FROM sales_read
)
SELECT batch_date, column_name, count(*) AS total_rows,
    count(*) - count(nullif(text, '')) AS blank_rows,
    count(*) FILTER (text <> '' AND NOT has_form) AS malformed_rows,
    count(*) FILTER (has_form AND NOT fits) AS unreadable_rows
FROM fields
GROUP BY ALL
