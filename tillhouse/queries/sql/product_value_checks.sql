SELECT check_name, batch_date, product_code, mrp, tax_pct, launch_date, last_price_revision
FROM (
    SELECT *,
        mrp NOT SIMILAR TO '\d+(\.\d+)?' OR mrp SIMILAR TO '[0.]+' AS price,
        tax_pct IS NOT NULL AND NOT coalesce(
            tax_pct SIMILAR TO '\d+(\.\d+)?' AND TRY_CAST(tax_pct AS DECIMAL(38, 34)) <= 50, false
        ) AS tax_rate,
        t_revision < t_launch_date AS revision_before_launch
    FROM product_read
) UNPIVOT (fails FOR check_name IN (price, tax_rate, revision_before_launch))
WHERE fails
