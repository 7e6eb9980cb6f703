WITH current AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, position_date ORDER BY recorded_at DESC) AS rn
        FROM loan_positions WHERE position_date = DATE '2024-12-31'
    ) WHERE rn = 1
),
rows AS (
    SELECT l.member_id, m.identification, l.loan_number, c.amount_to_current
    FROM loans l
    JOIN current c ON c.loan_id = l.loan_id
    JOIN deposit_accounts a ON a.member_id = l.member_id
    JOIN products p ON p.product_id = a.product_id AND p.classification = 'AH'
    LEFT JOIN members m ON m.member_id = l.member_id
    WHERE l.status = '0'
)
SELECT member_id, identification, loan_number, amount_to_current FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY loan_number DESC, amount_to_current DESC NULLS LAST) AS rn
    FROM rows
) WHERE rn = 1
