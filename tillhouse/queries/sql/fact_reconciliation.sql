SELECT s.batch_date, count(*) AS staged_rows, count(f.sales_id) AS fact_rows,
    count(*) - count(f.sales_id) AS outside_calendar,
    sum(s.net_amount)::DECIMAL(22, 2) AS staging_total,
    coalesce(sum(f.net_amount), 0)::DECIMAL(22, 2) AS fact_total,
    fact_rows - count(f.customer.sales_id) AS unknown_customers,
    fact_rows - count(f.product.sales_id) AS unknown_products,
    fact_rows - count(f.store.sales_id) AS unknown_stores,
    count(*) FILTER (f.return_reason_dq_flag = 'OK') AS ok_rows,
    count(*) FILTER (f.return_reason_dq_flag = 'INCONSISTENT') AS inconsistent_rows
FROM kept_sales s LEFT JOIN keyed_lines f ON f.sales_id = s.sales_id
GROUP BY s.batch_date
