SELECT batch_date, coalesce(defect, 'duplicate_key_in_batch') AS reject_reason, store_id,
    opening_date, latitude, longitude
FROM store_ranked
WHERE defect IS NOT NULL OR place > 1
