WITH totals AS (
    SELECT ['store', 'region', 'year', 'total'][bit_count(grouping(fiscal_year, region, id)) + 1]
            AS level,
        fiscal_year, region, id AS store_id, count(*) AS num_transactions,
        sum(net_amount)::DECIMAL(22, 2) AS total_net_revenue,
        (sum(net_amount) * 100)::HUGEINT AS cents
    FROM (
        SELECT year(sale_date + INTERVAL 9 MONTH)::INTEGER AS fiscal_year, store.region,
            coalesce(store.store_id, 'UNKNOWN') AS id, net_amount
        FROM keyed_lines
    )
    GROUP BY ROLLUP (fiscal_year, region, id)
    HAVING count(*) > 0
)
SELECT child.* EXCLUDE (cents),
    ((20000 * child.cents + parent.cents) // nullif(2 * parent.cents, 0) * 0.01)::DECIMAL(5, 2)
        AS pct_of_parent
FROM totals child
LEFT JOIN totals parent ON CASE child.level
    WHEN 'year' THEN parent.level = 'total'
    WHEN 'region' THEN parent.level = 'year' AND parent.fiscal_year = child.fiscal_year
    WHEN 'store' THEN parent.level = 'region' AND parent.fiscal_year = child.fiscal_year
        AND parent.region IS NOT DISTINCT FROM child.region
END
