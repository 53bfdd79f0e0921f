WITH mix AS (
    SELECT sales_channel, payment_mode, count(*) AS num_transactions,
        sum(net_amount)::DECIMAL(22, 2) AS total_net_revenue, sum(count(*)) OVER () AS all_lines
    FROM lines
    GROUP BY sales_channel, payment_mode
)
SELECT * EXCLUDE (all_lines),
    ((20000 * num_transactions + all_lines) // (2 * all_lines) * 0.01)::DECIMAL(5, 2)
        AS pct_of_all_transactions
FROM mix
