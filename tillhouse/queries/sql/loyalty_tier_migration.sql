SELECT earlier.customer_id IS NULL AS is_new, earlier.loyalty_tier AS from_tier,
    later.loyalty_tier AS to_tier, count(*) AS num_customers
FROM customer_versions later
LEFT JOIN customer_versions earlier ON earlier.customer_id = later.customer_id
    AND DATE '2025-06-30' BETWEEN earlier.valid_from AND earlier.valid_to
WHERE DATE '2025-12-31' BETWEEN later.valid_from AND later.valid_to
GROUP BY ALL
