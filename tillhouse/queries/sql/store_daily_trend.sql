WITH days AS (
    SELECT store_id, sale_date, year(sale_date + INTERVAL 9 MONTH) AS fiscal_year,
        sum(net_amount) AS net
    FROM keyed_lines
    WHERE store.sales_id IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, d.sale_date, d.net::DECIMAL(22, 2) AS net_revenue,
    sum(if(d.sale_date - past.sale_date < 7, past.net, 0))::DECIMAL(22, 2) AS net_7d,
    sum(if(d.sale_date - past.sale_date < 28, past.net, 0))::DECIMAL(22, 2) AS net_28d,
    sum(if(d.fiscal_year = past.fiscal_year, past.net, 0))::DECIMAL(22, 2) AS fiscal_ytd,
    sum(if(d.sale_date - past.sale_date = 7, past.net, 0))::DECIMAL(22, 2) AS net_week_before
FROM days d JOIN days past USING (store_id)
WHERE past.sale_date <= d.sale_date
GROUP BY store_id, d.sale_date, d.net
