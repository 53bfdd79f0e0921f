SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month_num,
    rpad(monthname(sale_date), 9, ' ') AS month_name, count(*) AS num_transactions,
    sum(quantity)::BIGINT AS total_units_sold,
    sum(gross_amount)::DECIMAL(22, 2) AS total_gross_revenue,
    sum(discount_amount)::DECIMAL(22, 2) AS total_discounts,
    sum(tax_amount)::DECIMAL(22, 2) AS total_tax,
    sum(net_amount)::DECIMAL(22, 2) AS total_net_revenue,
    ((sum(net_amount) * 200 + count(*))::HUGEINT // (2 * count(*)) * 0.01)::DECIMAL(12, 2)
        AS avg_order_value
FROM lines
GROUP BY ALL
