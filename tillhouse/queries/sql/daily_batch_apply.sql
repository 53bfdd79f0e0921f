WITH versions AS (
    SELECT 'dim_customer' AS target, customer_id AS natural_key, valid_from, valid_to, load_day
    FROM customer_versions
    UNION ALL SELECT 'dim_product', product_code, valid_from, valid_to, load_day
    FROM product_versions
),
store_states AS (
    SELECT store_id, load_day, struct_pack(*COLUMNS(* EXCLUDE (batch_date, load_day))) AS tracked
    FROM kept_stores
),
changes AS (
    SELECT 'inserted' AS action, * FROM versions
    UNION ALL BY NAME
    SELECT 'closed' AS action,
        * REPLACE (lead(load_day) OVER (PARTITION BY target, natural_key ORDER BY load_day)
            AS load_day)
    FROM versions
    UNION ALL BY NAME
    SELECT 'dim_store' AS target, store_id AS natural_key, load_day,
        if(row_number() OVER by_load = 1, 'inserted', 'updated') AS action
    FROM store_states
    WINDOW by_load AS (PARTITION BY store_id ORDER BY load_day)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER by_load
    UNION ALL BY NAME
    SELECT 'fact_sales' AS target, 'inserted' AS action, sales_id::VARCHAR AS natural_key, load_day
    FROM lines
)
SELECT target, action, natural_key, valid_from, valid_to
FROM changes
WHERE load_day = (SELECT max(batch_date) FROM loads)
