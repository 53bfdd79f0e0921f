WITH rejected AS (
    SELECT *, coalesce(defect, 'duplicate_key_in_batch') AS reject_reason
    FROM sales_ranked
    WHERE defect IS NOT NULL OR (place > 1 AND NOT is_resent)
)
SELECT batch_date, reject_reason, sales_id, tax_amount AS tax_amount_raw,
    net_amount AS net_amount_raw
FROM rejected
WHERE batch_date IS NULL
UNION ALL BY NAME
SELECT batch_date, reject_reason, tax_amount AS tax_amount_raw, net_amount AS net_amount_raw,
    sales_id AS sales_id_raw, quantity AS quantity_raw, gross_amount AS gross_amount_raw,
    discount_amount AS discount_amount_raw, transaction_ts AS transaction_ts_raw
FROM rejected
WHERE batch_date IS NOT NULL
