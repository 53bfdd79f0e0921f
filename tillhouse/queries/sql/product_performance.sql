SELECT product_code, product.product_name, product.category, product.subcategory, product.brand,
    product.product_status, count(*) AS num_transactions, sum(quantity)::BIGINT AS total_units_sold,
    sum(net_amount)::DECIMAL(22, 2) AS total_net_revenue,
    ((sum(net_amount) * 200 + count(*))::HUGEINT // (2 * count(*)) * 0.01)::DECIMAL(12, 2)
        AS avg_transaction_value
FROM keyed_lines
WHERE product.sales_id IS NOT NULL
GROUP BY ALL
