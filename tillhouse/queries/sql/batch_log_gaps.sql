WITH days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE
        AS batch_date
    FROM etl_batch_log
)
SELECT batch_date, count(batch_id) AS attempts,
    last(status ORDER BY started_at, batch_id) AS last_status,
    last(error_message ORDER BY started_at, batch_id) AS last_error
FROM days LEFT JOIN etl_batch_log USING (batch_date)
GROUP BY batch_date
HAVING count(*) FILTER (status = 'SUCCESS') = 0
