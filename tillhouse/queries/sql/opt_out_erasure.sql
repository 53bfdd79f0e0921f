WITH staged AS (
-- include stage_customer_upsert
), rejected AS (
-- include customer_quarantine
), members AS (
-- include dim_customer_scd2_merge
), stored AS (
    SELECT 'raw' AS layer, customer_id, email, phone FROM customer_management_system
    UNION ALL SELECT 'staging', customer_id, email, phone FROM staged
    UNION ALL SELECT 'rejects', customer_id, email, phone FROM rejected
    UNION ALL SELECT 'dimension', customer_id, email, phone FROM members
), erased AS (
    SELECT layer, customer_id,
        if(gdpr_opt_out, 'REDACTED', stored.email) AS email,
        if(gdpr_opt_out, 'REDACTED', stored.phone) AS phone
    FROM stored LEFT JOIN staged USING (customer_id)
)
SELECT layer, count(*) AS total_rows,
    count(*) FILTER (email = 'REDACTED' AND phone = 'REDACTED') AS redacted_rows,
    count(DISTINCT customer_id) FILTER (email = 'REDACTED' AND phone = 'REDACTED')
        AS redacted_customers,
    count(DISTINCT email) FILTER (email NOT IN ('', 'REDACTED')) AS distinct_emails,
    count(DISTINCT phone) FILTER (phone NOT IN ('', 'REDACTED')) AS distinct_phones
FROM erased
GROUP BY layer
