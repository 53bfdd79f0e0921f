WITH padded AS (
    SELECT * REPLACE (
        regexp_replace(regexp_replace(dob, '^(\d-)', '0\1'), '-(\d-)', '-0\1') AS dob,
        regexp_replace(regexp_replace(onboard_date, '^(\d-)', '0\1'), '-(\d-)', '-0\1')
            AS onboard_date
    )
    FROM customer_management_system
),
padded_fates AS (
    WITH customer_management_system AS (SELECT * FROM padded)
    SELECT * FROM (
        -- include shared_relations
        SELECT * FROM row_fates
    )
)
SELECT feed,
    coalesce(defect, CASE
        WHEN place = 1 THEN 'staged'
        WHEN feed = 'customer_management_system' THEN 'duplicate_customer_id'
        ELSE 'duplicate_key_in_batch'
    END) AS outcome,
    count(*) AS n,
    if(feed = 'sales_transaction' AND outcome = 'staged', (
        SELECT count(*) FROM kept_sales
        WHERE batch_date IS NULL AND return_reason_dq_flag = 'INCONSISTENT'
    ), 0) AS inconsistent_rows
FROM padded_fates
WHERE batch_date IS NULL
GROUP BY feed, outcome
