WITH members (dimension, natural_key, member_name, valid_from) AS (
    SELECT 'customer', customer_id, customer_name, onboard_date
    FROM kept_customers WHERE batch_date IS NULL
    UNION ALL SELECT 'product', product_code, product_name, launch_date
    FROM kept_products WHERE batch_date IS NULL
    UNION ALL SELECT 'store', store_id, store_name, NULL FROM kept_stores WHERE batch_date IS NULL
    UNION ALL SELECT 'customer', 'UNKNOWN', 'Unknown Customer', DATE '1900-01-01'
    UNION ALL SELECT 'product', 'UNKNOWN', 'Unknown Product', DATE '1900-01-01'
    UNION ALL SELECT 'store', 'UNKNOWN', 'Unknown Store', NULL
)
SELECT *, if(dimension = 'store', NULL, DATE '9999-12-31') AS valid_to,
    if(dimension = 'store', NULL, true) AS is_current
FROM members
