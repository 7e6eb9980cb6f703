WITH mv AS (SELECT DISTINCT * FROM movements),
contribution AS (
    SELECT a.account_id, a.member_id, p.product_name
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.product_name IN ('APORTES ORDINARIOS', 'APORTES CAMPAÑA')
)
SELECT m.movement_id, m.account_id, mem.identification, mem.full_name, c.product_name, m.channel,
       m.movement_date, m.amount, m.closing_balance,
       printf('Deposit of %s by member %s (%s) on %s through %s has no loan disbursement behind it.',
              coalesce(CAST(m.amount AS VARCHAR), 'null'), coalesce(mem.full_name, 'null'),
              coalesce(mem.identification, 'null'), coalesce(CAST(m.movement_date AS VARCHAR), 'null'),
              coalesce(m.channel, 'null')) AS message
FROM mv m
JOIN contribution c ON c.account_id = m.account_id
LEFT JOIN members mem ON mem.member_id = c.member_id
WHERE m.channel IS DISTINCT FROM 'Capitalización Aportes'
  AND m.amount > 80000
  AND (m.closing_balance < 400000 OR m.closing_balance > 420000)
  AND NOT EXISTS (
      SELECT 1 FROM loans l
      WHERE l.member_id = c.member_id
        AND l.disbursement_date IN (SELECT movement_date FROM movements)
  )
