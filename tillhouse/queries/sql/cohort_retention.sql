WITH purchases AS (
    SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_date
    FROM lines
    WHERE customer_id IN (SELECT customer_id FROM kept_customers)
),
activity AS (
    SELECT strftime(first_date, '%Y-%m') AS cohort_month,
        date_diff('month', date_trunc('month', first_date), sale_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers, sum(net_amount) AS net
    FROM purchases
    GROUP BY ALL
)
SELECT cohort_month, a.months_since, a.active_customers, start.active_customers AS cohort_size,
    ((20000 * a.active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
        AS retention_pct,
    a.net::DECIMAL(22, 2) AS net_revenue
FROM activity a JOIN activity start USING (cohort_month)
WHERE start.months_since = 0
