WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_code) AS baskets
    FROM (
        SELECT DISTINCT order_id, product_code FROM lines
        WHERE order_id <> '' AND product_code <> ''
    )
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS pair_orders,
    a.baskets AS orders_a, b.baskets AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets)
        AS lift
FROM items a JOIN items b USING (order_id)
WHERE a.product_code < b.product_code
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
