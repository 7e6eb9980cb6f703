WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, position_date ORDER BY recorded_at DESC) AS rn
        FROM loan_positions
    ) WHERE rn = 1
)
SELECT c.position_date, l.branch_id,
       CASE WHEN c.days_overdue <= 0 THEN '0' WHEN c.days_overdue <= 30 THEN '1-30'
            WHEN c.days_overdue <= 60 THEN '31-60' WHEN c.days_overdue <= 90 THEN '61-90'
            WHEN c.days_overdue <= 180 THEN '91-180' ELSE '>180' END AS bucket,
       count(*) AS loan_count, CAST(sum(c.balance) AS DECIMAL(18,2)) AS balance_total,
       CAST(sum(c.amount_to_current) AS DECIMAL(18,2)) AS to_current_total
FROM current c JOIN loans l ON l.loan_id = c.loan_id
GROUP BY ALL
