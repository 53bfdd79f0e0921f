SELECT last_updated_ts, count(*) AS n
FROM customer_management_system
WHERE NOT regexp_matches(last_updated_ts, '^\d{4}-\d{2}-\d{2}')
GROUP BY ALL
ORDER BY n DESC, last_updated_ts
LIMIT 30
