SELECT return_reason_dq_flag, count(*) AS n FROM kept_sales GROUP BY ALL
