SELECT sales_id, product_code, sale_date, quantity, product.mrp, product.tax_pct, gross_amount,
    (quantity * product.mrp::DECIMAL(22, 2))::DECIMAL(22, 2) AS expected_gross, tax_amount,
    round((gross_amount - discount_amount)::DECIMAL(22, 2) * product.tax_pct * 0.01, 2)
        ::DECIMAL(22, 2) AS expected_tax
FROM keyed_lines
WHERE abs(gross_amount - expected_gross) > 1 OR abs(tax_amount - expected_tax) > 1
