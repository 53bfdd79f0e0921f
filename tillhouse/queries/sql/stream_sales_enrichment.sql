SELECT sales_id, l.batch_date, sale_date, coalesce(c.customer_id, 'UNKNOWN') AS customer_id,
    loyalty_tier, coalesce(p.product_code, 'UNKNOWN') AS product_code, category, mrp,
    coalesce(s.store_id, 'UNKNOWN') AS store_id, region, net_amount
FROM valid_sales l
LEFT JOIN customer_versions c
    ON c.customer_id = l.customer_id AND sale_date BETWEEN c.valid_from AND c.valid_to
LEFT JOIN product_versions p
    ON p.product_code = l.product_code AND sale_date BETWEEN p.valid_from AND p.valid_to
LEFT JOIN latest_stores s ON s.store_id = l.store_id
WHERE year(sale_date) BETWEEN 1970 AND 2035
