SELECT v.customer_id, customer_name, if(gdpr_opt_out, 'REDACTED', email) AS email,
    if(gdpr_opt_out, 'REDACTED', phone) AS phone, city, state, loyalty_tier, status, gdpr_opt_out,
    count(sales_id) AS num_transactions,
    coalesce(sum(net_amount), 0)::DECIMAL(22, 2) AS lifetime_value,
    max(sale_date) AS last_purchase_date
FROM customer_versions v
LEFT JOIN lines l
    ON l.customer_id = v.customer_id AND l.load_day >= v.load_day AND sale_date >= valid_from
WHERE is_current
GROUP BY ALL
