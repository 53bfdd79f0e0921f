SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
    day(full_date)::INTEGER AS day_of_month, rpad(dayname(full_date), 9, ' ') AS day_name,
    isodow(full_date)::INTEGER AS day_of_week, isodow(full_date) > 5 AS is_weekend,
    month(full_date)::INTEGER AS month_num, rpad(monthname(full_date), 9, ' ') AS month_name,
    quarter(full_date)::INTEGER AS quarter, year(full_date)::INTEGER AS year,
    year(full_date + INTERVAL 9 MONTH)::INTEGER AS fiscal_year,
    strftime(full_date, '%Y-%m') AS year_month, count(sales_id) AS staged_sales
FROM (SELECT DATE '1970-01-01' + range::INTEGER AS full_date FROM range(24106))
LEFT JOIN kept_sales ON sale_date = full_date
GROUP BY full_date
