WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, position_date ORDER BY recorded_at DESC) AS rn
        FROM loan_positions WHERE position_date = DATE '2024-12-31'
    ) WHERE rn = 1
),
mobiles AS (
    SELECT member_id, arg_min_null(contact_value, contact_id) AS mobile
    FROM contacts WHERE is_main = 'Y' AND upper(trim(contact_class)) = 'TM'
    GROUP BY member_id
),
savings AS (
    SELECT a.member_id, a.account_number
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AH'
)
SELECT b.branch_code, l.member_id, m.identification, m.full_name, mo.mobile, l.loan_number, c.days_overdue,
       c.amount_to_current, s.account_number AS savings_account_number
FROM loans l
JOIN current c ON c.loan_id = l.loan_id
JOIN savings s ON s.member_id = l.member_id
LEFT JOIN branches b ON b.branch_id = l.branch_id
LEFT JOIN members m ON m.member_id = l.member_id
LEFT JOIN mobiles mo ON mo.member_id = l.member_id
WHERE l.status = '0'
ORDER BY m.identification NULLS FIRST, l.loan_number, s.account_number
