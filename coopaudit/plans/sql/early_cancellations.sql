WITH mv AS (SELECT DISTINCT * FROM movements)
SELECT m.movement_id, m.account_id, a.account_number, mem.identification, mem.full_name, p.product_name,
       m.movement_date, a.start_date, a.maturity_date, m.amount, m.opening_balance, m.closing_balance,
       printf('Was the cancellation of account %s of %s (%s) on %s, before its maturity on %s, authorized?',
              coalesce(a.account_number, 'null'), coalesce(mem.full_name, 'null'),
              coalesce(mem.identification, 'null'), coalesce(CAST(m.movement_date AS VARCHAR), 'null'),
              coalesce(CAST(a.maturity_date AS VARCHAR), 'null')) AS message
FROM mv m
JOIN deposit_accounts a ON a.account_id = m.account_id
LEFT JOIN products p ON p.product_id = a.product_id
LEFT JOIN members mem ON mem.member_id = a.member_id
WHERE a.product_id BETWEEN 41 AND 47
  AND NOT (
      coalesce(m.movement_date = a.start_date, false)
      OR coalesce(date_diff('day', m.movement_date, a.maturity_date) <= 0, false)
      OR coalesce(m.closing_balance > 0 AND m.closing_balance >= m.opening_balance, false)
      OR coalesce(m.opening_balance + m.amount = m.closing_balance, false)
  )
