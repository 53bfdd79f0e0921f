SELECT l.sales_id, 'customer' AS dimension, customer_id AS natural_key,
    if(l.customer.version_no IS NULL, 'resolved', 'moved') AS change,
    l.customer.valid_from AS old_valid_from, v.valid_from AS new_valid_from, net_amount
FROM keyed_lines l JOIN customer_versions v USING (customer_id)
WHERE sale_date BETWEEN v.valid_from AND v.valid_to
    AND v.version_no IS DISTINCT FROM l.customer.version_no
UNION ALL
SELECT l.sales_id, 'product', product_code, if(l.product.version_no IS NULL, 'resolved', 'moved'),
    l.product.valid_from, v.valid_from, net_amount
FROM keyed_lines l JOIN product_versions v USING (product_code)
WHERE sale_date BETWEEN v.valid_from AND v.valid_to
    AND v.version_no IS DISTINCT FROM l.product.version_no
UNION ALL
SELECT l.sales_id, 'store', store_id, 'resolved', NULL, NULL, net_amount
FROM keyed_lines l JOIN latest_stores USING (store_id)
WHERE l.store.sales_id IS NULL
