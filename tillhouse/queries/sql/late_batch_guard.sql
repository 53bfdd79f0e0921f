WITH conflicts AS (
    SELECT 'customer' AS dimension, s.batch_date
    FROM customer_states s JOIN customer_versions v USING (customer_id)
    WHERE v.is_current AND s.tracked IS DISTINCT FROM v.tracked
    UNION ALL
    SELECT 'product', s.batch_date
    FROM product_states s JOIN product_versions v USING (product_code)
    WHERE v.is_current AND s.tracked IS DISTINCT FROM v.tracked
)
SELECT batch_date, count(*) FILTER (dimension = 'customer') AS customer_conflicts,
    count(*) FILTER (dimension = 'product') AS product_conflicts,
    if(count(dimension) > 0, 'FAILED', 'SUCCESS') AS status
FROM loads LEFT JOIN conflicts USING (batch_date)
WHERE batch_date < (SELECT max(batch_date) FROM loads)
GROUP BY batch_date
