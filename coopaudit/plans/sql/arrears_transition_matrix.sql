WITH current AS (
    SELECT loan_id, position_date,
           CASE WHEN days_overdue <= 0 THEN '0' WHEN days_overdue <= 30 THEN '1-30'
                WHEN days_overdue <= 60 THEN '31-60' WHEN days_overdue <= 90 THEN '61-90'
                WHEN days_overdue <= 180 THEN '91-180' ELSE '>180' END AS bucket
    FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, position_date ORDER BY recorded_at DESC) AS rn
        FROM loan_positions
    ) WHERE rn = 1
)
SELECT c.position_date, p.bucket AS from_bucket, c.bucket AS to_bucket, count(*) AS loan_count
FROM current c
JOIN current p ON p.loan_id = c.loan_id
    AND p.position_date = (date_trunc('month', c.position_date) - INTERVAL 1 DAY)::DATE
GROUP BY ALL
