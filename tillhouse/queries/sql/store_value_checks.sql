SELECT 'coordinates' AS check_name, batch_date, store_id, opening_date, latitude, longitude
FROM store_read
WHERE (latitude IS NOT NULL AND t_latitude IS NULL)
    OR (longitude IS NOT NULL AND t_longitude IS NULL)
    OR TRY_CAST(latitude AS DECIMAL(38, 34)) NOT BETWEEN 6 AND 38
    OR TRY_CAST(longitude AS DECIMAL(38, 34)) NOT BETWEEN 68 AND 98
UNION ALL
SELECT 'future_opening', batch_date, store_id, opening_date, latitude, longitude
FROM store_read
WHERE t_opening_date > DATE '2025-12-31'
