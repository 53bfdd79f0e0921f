SELECT feed, batch_date,
    coalesce(defect, CASE
        WHEN feed <> 'customer_management_system' THEN 'duplicate_key_in_batch'
        WHEN batch_date IS NULL THEN 'duplicate_customer_id'
        ELSE 'duplicate_customer_id_in_batch'
    END) AS reject_reason,
    count(*) AS n
FROM row_fates
WHERE defect IS NOT NULL OR (place > 1 AND NOT is_resent)
GROUP BY ALL
