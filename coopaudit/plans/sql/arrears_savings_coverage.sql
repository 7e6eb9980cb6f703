WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, position_date ORDER BY recorded_at DESC) AS rn
        FROM loan_positions WHERE position_date = DATE '2024-12-31'
    ) WHERE rn = 1
),
arrears AS (
    SELECT l.member_id, count(*) FILTER (WHERE c.amount_to_current > 0) AS loans_in_arrears,
           sum(c.amount_to_current) AS arrears_total
    FROM current c JOIN loans l ON l.loan_id = c.loan_id
    WHERE l.status = '0'
    GROUP BY l.member_id
    HAVING sum(c.amount_to_current) > 0
),
savings AS (
    SELECT a.member_id, sum(a.current_balance - a.frozen_amount) AS savings_total
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AH' AND a.status = 'Activo'
    GROUP BY a.member_id
)
SELECT r.member_id, r.loans_in_arrears, CAST(r.arrears_total AS DECIMAL(18,2)) AS arrears_total,
       CAST(coalesce(s.savings_total, 0) AS DECIMAL(18,2)) AS savings_total,
       coalesce(s.savings_total, 0) >= r.arrears_total AS covered
FROM arrears r LEFT JOIN savings s ON s.member_id = r.member_id
