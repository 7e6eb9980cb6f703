WITH balances AS (
    SELECT m.member_id, m.identification, m.entry_date, sum(a.current_balance) AS contribution_balance
    FROM members m
    JOIN deposit_accounts a ON a.member_id = m.member_id
    JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AT'
    GROUP BY ALL
),
qualifying AS (
    SELECT l.* FROM loans l
    JOIN products p ON p.product_id = l.product_id
    JOIN branches b ON b.branch_id = l.branch_id
    WHERE l.status = '0' AND l.start_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND upper(p.product_name) LIKE '%APORTES%'
),
backed AS (
    SELECT q.member_id, sum(q.amount_financed) AS financed_total,
           arg_min_null(q.branch_id, q.loan_id) AS branch_id, arg_min_null(q.principal, q.loan_id) AS principal,
           arg_min_null(q.disbursement_date, q.loan_id) AS disbursement_date, arg_min_null(q.balance, q.loan_id) AS loan_balance
    FROM qualifying q JOIN members m ON m.member_id = q.member_id
    GROUP BY q.member_id
),
gaps AS (
    SELECT b.member_id, b.identification, b.contribution_balance, b.entry_date, k.branch_id, m.full_name,
           k.principal, k.disbursement_date, k.loan_balance, k.financed_total,
           5 * b.contribution_balance - k.financed_total AS gap
    FROM balances b JOIN backed k ON k.member_id = b.member_id JOIN members m ON m.member_id = b.member_id
)
SELECT member_id, identification, CAST(contribution_balance AS DECIMAL(18,2)) AS contribution_balance, entry_date,
       branch_id, full_name, principal, disbursement_date, loan_balance,
       CAST(financed_total AS DECIMAL(18,2)) AS financed_total, CAST(gap AS DECIMAL(18,2)) AS gap,
       printf('Pay %s into contributions to cover the loans financed.', CAST(CAST(-gap AS DECIMAL(18,2)) AS VARCHAR)) AS message
FROM gaps WHERE gap < 0
