WITH balances AS (
    SELECT m.member_id, m.identification, m.full_name, m.entry_date, m.branch_id, sum(a.current_balance) AS balance
    FROM members m
    JOIN deposit_accounts a ON a.member_id = m.member_id
    JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AT'
    GROUP BY ALL
)
SELECT bal.member_id, bal.identification, bal.full_name, b.branch_name, ag.branch_name AS agency_name,
       CAST(bal.balance AS DECIMAL(18,2)) AS balance, bal.entry_date
FROM balances bal
JOIN branches b ON b.branch_id = bal.branch_id
JOIN branches ag ON ag.branch_id = b.parent_id
WHERE bal.entry_date < DATE '2024-12-31'
