SELECT product.category,
    if(product.sales_id IS NULL, 'Unknown Product', product.product_name) AS product_name,
    order_status, return_reason, count(*) AS num_orders,
    sum(net_amount)::DECIMAL(22, 2) AS total_value
FROM keyed_lines
WHERE order_status IN ('RETURNED', 'CANCELLED')
GROUP BY ALL
