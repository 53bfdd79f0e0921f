SELECT product_code, tracked.*, valid_from, valid_to, is_current FROM product_versions
UNION ALL BY NAME
SELECT 'UNKNOWN' AS product_code, 'Unknown Product' AS product_name,
    DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
