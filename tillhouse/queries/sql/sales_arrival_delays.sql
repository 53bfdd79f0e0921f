WITH bands AS (
    SELECT batch_date,
        CASE
            WHEN days > 366 THEN 'over_a_year'
            WHEN days > 31 THEN 'within_year'
            WHEN days > 7 THEN 'within_month'
            WHEN days > 1 THEN 'within_week'
            WHEN days >= 0 THEN 'within_day'
            ELSE 'future_dated'
        END AS delay,
        count(*) AS num_lines, sum(net_amount)::DECIMAL(22, 2) AS net_amount,
        sum(count(*)) OVER (PARTITION BY batch_date) AS batch_lines
    FROM (SELECT *, batch_date - sale_date AS days FROM lines WHERE batch_date IS NOT NULL)
    GROUP BY batch_date, delay
)
SELECT * EXCLUDE (batch_lines),
    ((20000 * num_lines + batch_lines) // (2 * batch_lines) * 0.01)::DECIMAL(5, 2) AS pct_of_batch
FROM bands
