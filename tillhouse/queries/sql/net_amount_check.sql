WITH parsed AS (
    SELECT *, [
        if(amount SIMILAR TO '\d+(\.\d+)?', TRY_CAST(amount AS DECIMAL(28, 10)), NULL)
        FOR amount IN [gross_amount, discount_amount, tax_amount, net_amount]
    ] AS amounts
    FROM sales_transaction
)
SELECT batch_date, sales_id, COLUMNS('_amount$'),
    (amounts[1] - amounts[2] + amounts[3])::DECIMAL(30, 10) AS calculated_net
FROM parsed
WHERE abs(calculated_net - amounts[4]) > 1
