SELECT feed, column_name, value, count(*) AS n
FROM raw_cells
WHERE column_name IN (
    'region', 'ownership_model', 'store_status', 'country', 'category', 'subcategory', 'brand',
    'product_status', 'gender', 'kyc_type', 'status', 'loyalty_tier', 'gdpr_opt_out',
    'sales_channel', 'payment_mode', 'order_status', 'return_reason'
)
GROUP BY ALL
