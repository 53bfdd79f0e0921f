WITH forms AS (
    SELECT *, CASE
        WHEN column_name IN ('product_sk', 'customer_sk', 'sales_id', 'quantity') THEN '\d+'
        WHEN column_name SIMILAR TO 'mrp|tax_pct|.*_amount' THEN '\d+(\.\d+)?'
        WHEN column_name IN ('latitude', 'longitude') THEN '-?\d+(\.\d+)?'
        WHEN column_name IN ('opening_date', 'launch_date', 'last_price_revision')
            THEN '\d{4}-\d\d-\d\d'
        WHEN column_name IN ('dob', 'onboard_date') THEN '\d\d-\d\d-\d{4}'
        WHEN column_name = 'transaction_ts' THEN '(?s)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d.*'
    END AS form
    FROM (SELECT *, count(*) AS n FROM raw_cells GROUP BY ALL)
),
cells AS (
    SELECT feed, batch_date, sum(if(value <> '', 0, n))::BIGINT AS blank_cells,
        sum(if(value <> '' AND value NOT SIMILAR TO form, n, 0))::BIGINT AS malformed_cells,
        sum(if(value SIMILAR TO form, n, 0))::BIGINT AS formed_cells,
        count(*) FILTER (
            value <> '' AND n > 1 AND column_name IN (
                split_part(feed, '_', 1) || '_id', split_part(feed, '_', 1) || '_code'
            )
        ) AS repeated_keys
    FROM forms
    GROUP BY ALL
),
read_rows (feed, batch_date, reads, is_orphan) AS (
    SELECT 'store_information', batch_date,
        [t_opening_date IS NOT NULL, t_latitude IS NOT NULL, t_longitude IS NOT NULL], NULL
    FROM store_read
    UNION ALL
    SELECT 'product_master', batch_date, [
        t_sk IS NOT NULL AND product_sk[1] <> '-', t_launch_date IS NOT NULL,
        t_mrp IS NOT NULL AND mrp[1] <> '-', t_tax IS NOT NULL AND tax_pct[1] <> '-',
        t_revision IS NOT NULL
    ], NULL
    FROM product_read
    UNION ALL
    SELECT 'customer_management_system', batch_date, [
        t_sk IS NOT NULL AND customer_sk[1] <> '-', t_dob IS NOT NULL, t_onboard_date IS NOT NULL
    ], NULL
    FROM customer_read
    UNION ALL
    SELECT 'sales_transaction', batch_date, [
        t_id IS NOT NULL, t_ts IS NOT NULL, t_quantity IS NOT NULL AND quantity[1] <> '-',
        t_gross IS NOT NULL AND gross_amount[1] <> '-',
        t_discount IS NOT NULL AND discount_amount[1] <> '-', t_tax IS NOT NULL, t_net IS NOT NULL
    ], (
        customer_id IN (SELECT customer_id FROM customer_management_system)
        AND product_code IN (SELECT product_code FROM product_master)
        AND store_id IN (SELECT store_id FROM store_information)
    ) IS NOT TRUE
    FROM sales_read
)
SELECT r.feed, r.batch_date, count(*) AS total_rows, blank_cells, malformed_cells,
    (formed_cells - sum(list_sum(reads::INTEGER[])))::BIGINT AS unreadable_cells, repeated_keys,
    sum(is_orphan::INTEGER)::BIGINT AS orphan_rows
FROM read_rows r JOIN cells c ON c.feed = r.feed AND c.batch_date IS NOT DISTINCT FROM r.batch_date
GROUP BY r.feed, r.batch_date, blank_cells, malformed_cells, formed_cells, repeated_keys
