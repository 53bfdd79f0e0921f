SELECT batch_date, strftime(sale_date, '%Y-%m') AS year_month, count(*) AS added_lines,
    sum(net_amount)::DECIMAL(22, 2) AS added_net,
    (sum(count(*)) OVER by_load)::BIGINT AS total_lines,
    (sum(sum(net_amount)) OVER by_load)::DECIMAL(22, 2) AS total_net,
    row_number() OVER by_load > 1 AS restated
FROM lines
GROUP BY batch_date, year_month
WINDOW by_load AS (PARTITION BY year_month ORDER BY batch_date NULLS FIRST)
