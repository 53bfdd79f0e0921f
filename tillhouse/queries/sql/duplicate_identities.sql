SELECT column_name, value, count(*) AS n, count(DISTINCT customer_id) AS num_customers
FROM customer_management_system
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (kyc_number, email, phone))
WHERE value <> '' OR column_name = 'phone'
GROUP BY ALL
HAVING n > 1
