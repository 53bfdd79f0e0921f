SELECT order_status, count(nullif(return_reason, '')) AS has_reason,
    count(*) - has_reason AS no_reason
FROM sales_transaction
GROUP BY order_status
