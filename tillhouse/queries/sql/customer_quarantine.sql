SELECT batch_date,
    coalesce(defect, 'duplicate_customer_id' || if(batch_date IS NULL, '', '_in_batch'))
        AS reject_reason,
    customer_sk, customer_id, customer_name, kyc_number, email, phone
FROM customer_ranked
WHERE defect IS NOT NULL OR place > 1
