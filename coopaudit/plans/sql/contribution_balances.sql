SELECT m.member_id, m.identification, m.entry_date, CAST(sum(a.current_balance) AS DECIMAL(18,2)) AS balance
FROM members m
JOIN deposit_accounts a ON a.member_id = m.member_id
JOIN products p ON p.product_id = a.product_id
WHERE p.classification = 'AT'
GROUP BY m.member_id, m.identification, m.entry_date
