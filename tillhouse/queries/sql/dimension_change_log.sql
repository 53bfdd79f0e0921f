WITH attribute_values AS (
    SELECT 'customer' AS dimension, *
    FROM (
        SELECT natural_key, load_day, COLUMNS(* EXCLUDE (natural_key, load_day))::VARCHAR
        FROM (SELECT customer_id AS natural_key, load_day, tracked.* FROM customer_states)
    ) UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (natural_key, load_day))))
    UNION ALL
    SELECT 'product', *
    FROM (
        SELECT natural_key, load_day, COLUMNS(* EXCLUDE (natural_key, load_day))::VARCHAR
        FROM (SELECT product_code AS natural_key, load_day, tracked.* FROM product_states)
    ) UNPIVOT INCLUDE NULLS (value FOR attribute IN (COLUMNS(* EXCLUDE (natural_key, load_day))))
)
SELECT dimension, natural_key, load_day AS batch_date, attribute,
    lag(value) OVER by_load AS old_value, value AS new_value
FROM attribute_values
WINDOW by_load AS (PARTITION BY dimension, natural_key, attribute ORDER BY load_day)
QUALIFY row_number() OVER by_load > 1 AND old_value IS DISTINCT FROM new_value
