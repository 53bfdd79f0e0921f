SELECT kyc_type, length(kyc_number)::INTEGER AS kyc_len, count(*) AS n
FROM customer_management_system
WHERE kyc_number <> ''
GROUP BY ALL
