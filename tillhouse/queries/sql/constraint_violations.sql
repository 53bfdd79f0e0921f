WITH candidate AS (
    UNPIVOT (
        SELECT
            (SELECT count(*) - count(DISTINCT store_id) FROM store_judged WHERE defect IS NULL)
                AS store_pk,
            (SELECT count(*) - count(DISTINCT product_code) FROM product_judged
                WHERE defect IS NULL) AS product_pk,
            (SELECT count(*) - count(DISTINCT customer_id) FROM customer_judged
                WHERE defect IS NULL) AS customer_pk,
            count(*) - count(DISTINCT sales_id) AS sales_pk,
            count(*) - count(sale_date) AS date_not_null,
            count(*) FILTER (year(sale_date) NOT BETWEEN 1970 AND 2035) AS date_fk,
            count(*) - count(customer_id) AS customer_not_null,
            count(*) - count(product_code) AS product_not_null,
            count(*) - count(store_id) AS store_not_null,
            count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM kept_customers))
                AS customer_fk,
            count(product_code) FILTER (
                product_code NOT IN (SELECT product_code FROM kept_products)
            ) AS product_fk,
            count(store_id) FILTER (store_id NOT IN (SELECT store_id FROM kept_stores)) AS store_fk
        FROM valid_sales
    ) ON COLUMNS(*) INTO NAME rule VALUE violations
)
SELECT 'candidate' AS stage, rule, violations FROM candidate
UNION ALL SELECT 'published', rule, 0 FROM candidate
