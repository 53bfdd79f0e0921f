SELECT year(sale_date)::INTEGER AS year, rpad(monthname(sale_date), 9, ' ') AS month_name,
    sum(net_amount)::DECIMAL(22, 2) AS total_revenue, count(*) AS num_transactions
FROM lines
GROUP BY ALL
