SELECT sale_date AS full_date, count(*) AS staged_sales
FROM kept_sales ANTI JOIN lines USING (sales_id)
GROUP BY ALL
