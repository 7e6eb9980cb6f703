WITH debts AS (
    SELECT l.loan_id, l.member_id, p.amount_to_current AS size,
           sum(p.amount_to_current) OVER (PARTITION BY l.member_id ORDER BY p.days_overdue DESC, l.loan_id) AS upto
    FROM (SELECT DISTINCT ON (loan_id) * FROM loan_positions WHERE position_date = DATE '2024-12-31' ORDER BY loan_id, recorded_at DESC) p
    JOIN loans l ON l.loan_id = p.loan_id
    WHERE l.status = '0' AND p.amount_to_current > 0
), funds AS (
    SELECT a.account_id, a.member_id, a.current_balance - a.frozen_amount AS size,
           sum(a.current_balance - a.frozen_amount) OVER (PARTITION BY a.member_id ORDER BY a.account_id) AS upto
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AH' AND a.status = 'Activo' AND a.current_balance > a.frozen_amount
), paid AS (
    SELECT d.loan_id, f.account_id, d.member_id, least(d.upto, f.upto) - greatest(d.upto - d.size, f.upto - f.size) AS amount
    FROM debts d JOIN funds f ON f.member_id = d.member_id AND f.upto - f.size < d.upto AND d.upto - d.size < f.upto
)
SELECT loan_id, account_id, member_id, amount::DECIMAL(18,2) AS amount FROM paid
UNION ALL
SELECT d.loan_id, NULL, d.member_id, (d.size - coalesce(p.amount, 0))::DECIMAL(18,2)
FROM debts d LEFT JOIN (SELECT loan_id, sum(amount) AS amount FROM paid GROUP BY loan_id) p ON p.loan_id = d.loan_id
WHERE d.size > coalesce(p.amount, 0)
