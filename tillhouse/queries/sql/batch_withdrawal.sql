WITH withdrawn AS (SELECT min(batch_date) AS batch_date FROM loads),
other_stores AS (SELECT * FROM store_information ANTI JOIN withdrawn USING (batch_date)),
other_products AS (SELECT * FROM product_master ANTI JOIN withdrawn USING (batch_date)),
other_customers AS (SELECT * FROM customer_management_system ANTI JOIN withdrawn USING (batch_date)),
other_sales AS (SELECT * FROM sales_transaction ANTI JOIN withdrawn USING (batch_date)),
old AS (
    -- include fact_sales_incremental
),
new AS (
    WITH store_information AS (SELECT * FROM other_stores),
    product_master AS (SELECT * FROM other_products),
    customer_management_system AS (SELECT * FROM other_customers),
    sales_transaction AS (SELECT * FROM other_sales)
    SELECT * FROM (
        -- include shared_relations
        -- include fact_sales_incremental
    )
)
SELECT sales_id,
    CASE
        WHEN new.date_key IS NULL THEN 'removed'
        WHEN old.date_key IS NULL THEN 'added'
        WHEN old.batch_date IS DISTINCT FROM new.batch_date THEN 'replaced'
        WHEN old.customer_id <> new.customer_id OR old.customer_valid_from <> new.customer_valid_from
            OR old.product_code <> new.product_code
            OR old.product_valid_from <> new.product_valid_from
            OR old.store_id <> new.store_id THEN 'rekeyed'
    END AS change,
    old.batch_date AS old_batch_date, new.batch_date AS new_batch_date,
    old.net_amount AS old_net_amount, new.net_amount AS new_net_amount,
    new.customer_id, new.customer_valid_from, new.product_code, new.product_valid_from, new.store_id
FROM old FULL JOIN new USING (sales_id)
WHERE change IS NOT NULL
