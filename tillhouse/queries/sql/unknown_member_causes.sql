WITH misses AS (
    SELECT 'customer' AS dimension, customer_id AS id, load_day, net_amount
    FROM keyed_lines WHERE customer.sales_id IS NULL
    UNION ALL SELECT 'product', product_code, load_day, net_amount
    FROM keyed_lines WHERE product.sales_id IS NULL
    UNION ALL SELECT 'store', store_id, load_day, net_amount
    FROM keyed_lines WHERE store.sales_id IS NULL
),
arrivals AS (
    SELECT dimension, id, true AS delivered,
        min(coalesce(batch_date, DATE '-infinity')) FILTER (defect IS NULL) AS first_valid
    FROM (
        SELECT 'customer' AS dimension, customer_id AS id, batch_date, defect FROM customer_judged
        UNION ALL SELECT 'product', product_code, batch_date, defect FROM product_judged
        UNION ALL SELECT 'store', store_id, batch_date, defect FROM store_judged
    )
    GROUP BY dimension, id
)
SELECT dimension,
    CASE
        WHEN coalesce(id, '') = '' THEN 'blank_reference'
        WHEN delivered IS NULL THEN 'never_delivered'
        WHEN first_valid IS NULL THEN 'master_rejected'
        WHEN first_valid > load_day THEN 'master_arrived_later'
        ELSE 'before_first_version'
    END AS cause,
    count(*) AS num_lines, sum(net_amount)::DECIMAL(22, 2) AS net_amount,
    count(DISTINCT nullif(id, '')) AS distinct_keys
FROM misses LEFT JOIN arrivals USING (dimension, id)
GROUP BY dimension, cause
