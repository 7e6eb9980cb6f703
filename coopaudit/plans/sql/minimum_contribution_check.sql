WITH balances AS (
    SELECT m.member_id, m.identification, m.entry_date, sum(a.current_balance) AS balance
    FROM members m
    JOIN deposit_accounts a ON a.member_id = m.member_id
    JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AT'
    GROUP BY m.member_id, m.identification, m.entry_date
)
SELECT member_id, identification, CAST(balance AS DECIMAL(18,2)) AS balance, entry_date,
       coalesce(balance < 54512, false) AS below_minimum,
       CASE WHEN coalesce(balance < 54512, false)
            THEN printf('Contributions of %s are below the minimum: pay in the difference.', coalesce(CAST(CAST(balance AS DECIMAL(18,2)) AS VARCHAR), 'null'))
            ELSE 'No finding.' END AS message
FROM balances
WHERE entry_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
