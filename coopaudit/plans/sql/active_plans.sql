SELECT a.account_id, m.identification, m.full_name, a.start_date, a.periodic_instalment, a.current_balance
FROM deposit_accounts a
JOIN products p ON p.product_id = a.product_id
LEFT JOIN members m ON m.member_id = a.member_id
WHERE p.product_name = 'PLAN APORTES MENSUAL' AND lower(a.status) = 'activo' AND a.start_date < DATE '2024-12-31'
