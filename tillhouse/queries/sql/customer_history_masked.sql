SELECT customer_id, valid_from, valid_to, is_current, customer_name, loyalty_tier,
    if(masked, 'REDACTED', email) AS email, if(masked, 'REDACTED', phone) AS phone, masked
FROM (
    SELECT *, customer_id IN (
        SELECT customer_id FROM customer_versions WHERE is_current AND gdpr_opt_out
    ) AS masked
    FROM customer_versions
)
