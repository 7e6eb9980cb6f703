SELECT a.account_id, a.account_number, a.member_id, p.product_name, a.current_balance,
       (SELECT max(m.movement_date) FROM movements m WHERE m.account_id = a.account_id) AS last_movement_date
FROM deposit_accounts a LEFT JOIN products p ON p.product_id = a.product_id
WHERE a.status = 'Activo'
  AND NOT EXISTS (
      SELECT 1 FROM movements m
      WHERE m.account_id = a.account_id AND m.movement_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
  )
