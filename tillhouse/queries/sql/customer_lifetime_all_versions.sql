SELECT v.customer_id, customer_name, loyalty_tier, version_no AS num_versions,
    count(sales_id) AS num_transactions,
    coalesce(sum(net_amount), 0)::DECIMAL(22, 2) AS lifetime_value,
    min(sale_date) AS first_purchase_date, max(sale_date) AS last_purchase_date
FROM customer_versions v LEFT JOIN keyed_lines l ON l.customer.customer_id = v.customer_id
WHERE is_current
GROUP BY ALL
