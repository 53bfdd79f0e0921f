SELECT customer_id, phone
FROM customer_management_system
WHERE phone[1] = '-'
ORDER BY customer_id NULLS LAST, phone
LIMIT 20
