SELECT order_id, product_code, count(*) AS n FROM sales_transaction GROUP BY ALL HAVING n > 1
