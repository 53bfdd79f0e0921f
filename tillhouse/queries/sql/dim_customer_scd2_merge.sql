SELECT customer_id, tracked.*, valid_from, valid_to, is_current FROM customer_versions
UNION ALL BY NAME
SELECT 'UNKNOWN' AS customer_id, 'Unknown Customer' AS customer_name,
    DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
