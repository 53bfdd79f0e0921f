WITH mart_rows (mart, label, num_lines, net_value) AS (
    SELECT 'monthly_sales_summary', strftime(sale_date, '%Y-%m'), count(*), sum(net_amount)
    FROM lines GROUP BY ALL
    UNION ALL
    SELECT 'store_performance', store_id, count(*), sum(net_amount)
    FROM keyed_lines WHERE store.sales_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'product_performance', product_code, count(*), sum(net_amount)
    FROM keyed_lines WHERE product.sales_id IS NOT NULL
    GROUP BY product_code, product.product_name, product.category, product.subcategory,
        product.brand, product.product_status
    UNION ALL
    SELECT 'returns_analysis', concat(category, '|', name, '|', order_status, '|', return_reason),
        count(*), sum(net_amount)
    FROM (
        SELECT *, product.category,
            if(product.sales_id IS NULL, 'Unknown Product', product.product_name) AS name
        FROM keyed_lines WHERE order_status IN ('RETURNED', 'CANCELLED')
    )
    GROUP BY category, name, order_status, return_reason
)
SELECT mart,
    (row_number() OVER (PARTITION BY mart ORDER BY
        if(mart = 'returns_analysis', num_lines, 0) DESC,
        if(mart = 'monthly_sales_summary', label, ''), net_value DESC, num_lines DESC, label
    ))::INTEGER AS position,
    label, num_lines, net_value::DECIMAL(22, 2) AS net_value
FROM mart_rows
QUALIFY position <= if(mart = 'monthly_sales_summary', 12, 10)
