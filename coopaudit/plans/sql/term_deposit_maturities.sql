SELECT a.account_id, a.account_number, a.member_id, m.identification, p.product_name, a.maturity_date,
       CAST(date_diff('day', DATE '2024-12-31', a.maturity_date) AS INTEGER) AS days_to_maturity, a.current_balance
FROM deposit_accounts a
JOIN products p ON p.product_id = a.product_id
LEFT JOIN members m ON m.member_id = a.member_id
WHERE p.classification = 'CD' AND a.status = 'Activo'
  AND a.maturity_date > DATE '2024-12-31' AND a.maturity_date <= DATE '2024-12-31' + INTERVAL 30 DAY
