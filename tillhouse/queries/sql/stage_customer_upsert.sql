SELECT * EXCLUDE (batch_date, load_day), batch_date AS last_batch_date
FROM kept_customers
QUALIFY load_day = max(load_day) OVER (PARTITION BY customer_id)
