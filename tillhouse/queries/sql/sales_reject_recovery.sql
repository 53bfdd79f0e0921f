SELECT defect AS reject_reason, count(k.sales_id) AS recovered_rows,
    count(t_id) - count(k.sales_id) AS outstanding_rows, count(*) - count(t_id) AS untraceable_rows
FROM sales_judged LEFT JOIN kept_sales k ON k.sales_id = t_id
WHERE defect IS NOT NULL
GROUP BY defect
