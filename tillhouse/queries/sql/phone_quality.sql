SELECT count(*) AS total, count(*) FILTER (phone[1] = '-') AS negative_phones,
    count(*) FILTER (NOT regexp_full_match(phone, '-?\d+')) AS non_numeric_phones,
    count(*) FILTER (NOT regexp_full_match(phone, '-*([^-]-*){10}')) AS wrong_length_phones
FROM customer_management_system
