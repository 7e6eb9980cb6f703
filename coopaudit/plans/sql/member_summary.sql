WITH acc AS (
    SELECT a.member_id, count(*) AS accounts,
           sum(a.current_balance) FILTER (WHERE p.classification = 'AT') AS contributions,
           sum(a.current_balance) FILTER (WHERE p.classification = 'AH') AS savings
    FROM deposit_accounts a LEFT JOIN products p ON p.product_id = a.product_id
    GROUP BY a.member_id
),
ln AS (
    SELECT member_id, count(*) AS active_loans, sum(balance) AS loan_balance
    FROM loans WHERE status = '0' GROUP BY member_id
),
mv AS (
    SELECT a.member_id, count(DISTINCT m.movement_id) AS movements_2024
    FROM movements m JOIN deposit_accounts a ON a.account_id = m.account_id
    WHERE m.movement_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY a.member_id
)
SELECT m.member_id, coalesce(acc.accounts, 0) AS accounts,
       CAST(coalesce(acc.contributions, 0) AS DECIMAL(18,2)) AS contributions,
       CAST(coalesce(acc.savings, 0) AS DECIMAL(18,2)) AS savings,
       coalesce(ln.active_loans, 0) AS active_loans,
       CAST(coalesce(ln.loan_balance, 0) AS DECIMAL(18,2)) AS loan_balance,
       coalesce(mv.movements_2024, 0) AS movements_2024
FROM members m
LEFT JOIN acc ON acc.member_id = m.member_id
LEFT JOIN ln ON ln.member_id = m.member_id
LEFT JOIN mv ON mv.member_id = m.member_id
