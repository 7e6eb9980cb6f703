WITH versions AS (SELECT DISTINCT * FROM loan_positions),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id, position_date ORDER BY recorded_at DESC) AS rn,
           count(*) OVER (PARTITION BY loan_id, position_date) AS versions
    FROM versions
)
SELECT loan_id, position_date, days_overdue, overdue_instalments, balance, amount_to_current, recorded_at, versions
FROM ranked WHERE rn = 1
