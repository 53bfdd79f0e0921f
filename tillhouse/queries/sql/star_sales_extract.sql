SELECT sales_id, sale_date AS full_date, year(sale_date + INTERVAL 9 MONTH)::INTEGER AS fiscal_year,
    isodow(sale_date) > 5 AS is_weekend, coalesce(customer.customer_id, 'UNKNOWN') AS customer_id,
    customer.loyalty_tier, customer.city AS customer_city,
    coalesce(product.product_code, 'UNKNOWN') AS product_code,
    if(product.sales_id IS NULL, 'Unknown Product', product.product_name) AS product_name,
    product.category, product.mrp, coalesce(store.store_id, 'UNKNOWN') AS store_id,
    if(store.sales_id IS NULL, 'Unknown Store', store.store_name) AS store_name, store.region,
    quantity, net_amount, order_status
FROM keyed_lines
