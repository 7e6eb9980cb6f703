WITH mv AS (SELECT DISTINCT * FROM movements),
ordinary AS (
    SELECT a.account_id, a.account_number, a.member_id
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.product_name = 'APORTES ORDINARIOS'
),
deposits AS (
    SELECT m.movement_id, o.account_number, o.member_id, m.movement_date, m.amount
    FROM mv m JOIN ordinary o ON o.account_id = m.account_id
    WHERE m.movement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
      AND m.channel IS NOT NULL AND m.channel <> 'Capitalización Aportes'
      AND m.amount > 64000
)
SELECT d.movement_id, d.account_number, d.member_id, d.movement_date, d.amount, l.loan_id, l.loan_number,
       l.disbursement_date, l.amount_financed,
       CAST(date_diff('day', l.disbursement_date, d.movement_date) AS INTEGER) AS days_from_disbursement,
       d.movement_date = l.disbursement_date AS same_day
FROM deposits d
JOIN loans l ON l.member_id = d.member_id
    AND l.disbursement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
