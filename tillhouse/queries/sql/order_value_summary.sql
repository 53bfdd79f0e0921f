WITH whole_orders AS (
    SELECT strftime(min(sale_date), '%Y-%m') AS year_month, count(*) AS line_count,
        sum(net_amount) AS value, bool_or(order_status IN ('RETURNED', 'CANCELLED')) AS has_return
    FROM lines
    WHERE order_id <> ''
    GROUP BY order_id
)
SELECT year_month, count(*) AS num_orders, sum(line_count)::BIGINT AS num_lines,
    sum(value)::DECIMAL(22, 2) AS total_net_revenue,
    ((sum(value) * 200 + count(*))::HUGEINT // (2 * count(*)) * 0.01)::DECIMAL(22, 2)
        AS avg_order_value,
    list(value ORDER BY value)[(count(*) + 1) // 2]::DECIMAL(22, 2) AS median_order_value,
    count(*) FILTER (has_return) AS orders_with_return
FROM whole_orders
GROUP BY year_month
