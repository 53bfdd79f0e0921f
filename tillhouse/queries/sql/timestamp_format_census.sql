SELECT column_name,
    CASE
        WHEN shape[:19] IN ('9999-99-99 99:99:99', '9999-99-99T99:99:99') THEN 'FULL_TIMESTAMP'
        WHEN NOT is_sale AND shape SIMILAR TO '99:99(\.9+)?' THEN 'TIME_ONLY_TRUNCATED'
        WHEN is_sale AND shape = '9999-99-99' THEN 'DATE_ONLY'
        WHEN is_sale AND shape[:10] = '99-99-9999' THEN 'DD-MM-YYYY_VARIANT'
        WHEN shape = '' THEN 'BLANK'
        ELSE 'OTHER/UNKNOWN'
    END AS ts_pattern,
    count(*) AS n
FROM (
    SELECT column_name, column_name = 'transaction_ts' AS is_sale,
        regexp_replace(coalesce(value, ''), '\d', '9', 'g') AS shape
    FROM raw_cells
    WHERE column_name IN ('last_updated_ts', 'transaction_ts')
)
GROUP BY ALL
