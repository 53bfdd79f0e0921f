SELECT column_name,
    CASE regexp_replace(coalesce(value, ''), '\d', '9', 'g')
        WHEN '9999-99-99' THEN 'YYYY-MM-DD'
        WHEN '99-99-9999' THEN 'DD-MM-YYYY'
        WHEN '99/99/9999' THEN 'DD/MM/YYYY'
        WHEN '' THEN 'BLANK'
        ELSE 'OTHER/UNKNOWN'
    END AS date_pattern,
    count(*) AS n
FROM raw_cells
WHERE column_name IN ('opening_date', 'launch_date', 'last_price_revision', 'dob', 'onboard_date')
GROUP BY ALL
