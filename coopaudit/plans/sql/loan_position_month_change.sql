WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, position_date ORDER BY recorded_at DESC) AS rn
        FROM loan_positions
    ) WHERE rn = 1
)
SELECT c.loan_id, c.position_date, c.days_overdue, p.days_overdue AS previous_days_overdue, c.balance,
       p.balance AS previous_balance, CAST(c.days_overdue - p.days_overdue AS INTEGER) AS days_change
FROM current c
LEFT JOIN current p ON p.loan_id = c.loan_id
    AND p.position_date = (date_trunc('month', c.position_date) - INTERVAL 1 DAY)::DATE
