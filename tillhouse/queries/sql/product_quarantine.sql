SELECT batch_date, coalesce(defect, 'duplicate_key_in_batch') AS reject_reason, product_code,
    product_sk, launch_date, last_price_revision, mrp, tax_pct
FROM product_ranked
WHERE defect IS NOT NULL OR place > 1
