WITH current AS (
    SELECT DISTINCT loan_id FROM loan_positions WHERE position_date = DATE '2024-12-31'
),
savings AS (
    SELECT a.member_id, a.account_id, a.account_number, a.current_balance, a.tax_exempt
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AH'
)
SELECT DISTINCT l.member_id, m.identification, b.branch_code, s.account_number AS savings_account_number,
       s.current_balance, s.tax_exempt
FROM loans l
JOIN current c ON c.loan_id = l.loan_id
JOIN savings s ON s.member_id = l.member_id
LEFT JOIN branches b ON b.branch_id = l.branch_id
LEFT JOIN members m ON m.member_id = l.member_id
WHERE l.status = '0'
ORDER BY identification NULLS FIRST, savings_account_number, branch_code NULLS FIRST
