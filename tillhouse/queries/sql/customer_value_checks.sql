SELECT 'implausible_dob' AS check_name, batch_date, customer_id, dob AS value
FROM customer_read
WHERE t_dob NOT BETWEEN DATE '1925-12-31' AND DATE '2025-12-31'
UNION ALL
SELECT 'invalid_email', batch_date, customer_id, email
FROM customer_management_system
WHERE email NOT SIMILAR TO '|[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'
