SELECT count(*) FILTER (quantity NOT SIMILAR TO '0*[1-9]\d*') AS bad_quantity,
    count(*) FILTER (gross_amount NOT SIMILAR TO '\d+(\.\d+)?') AS bad_gross_amount,
    count(*) FILTER (discount_amount NOT SIMILAR TO '\d+(\.\d+)?') AS bad_discount,
    count(*) FILTER (tax_amount NOT SIMILAR TO '\d+(\.\d+)?') AS bad_tax,
    count(*) FILTER (net_amount NOT SIMILAR TO '\d+(\.\d+)?') AS bad_net_amount
FROM sales_transaction
