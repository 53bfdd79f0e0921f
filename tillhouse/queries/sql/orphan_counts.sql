SELECT
    count(*) - count(*) FILTER (customer_id IN (SELECT customer_id FROM customer_management_system))
        AS orphan_customers,
    count(*) - count(*) FILTER (product_code IN (SELECT product_code FROM product_master))
        AS orphan_products,
    count(*) - count(*) FILTER (store_id IN (SELECT store_id FROM store_information))
        AS orphan_stores
FROM sales_transaction
