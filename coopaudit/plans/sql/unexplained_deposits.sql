WITH mv AS (SELECT DISTINCT * FROM movements),
ordinary AS (
    SELECT a.account_id, a.account_number, a.member_id
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.product_name = 'APORTES ORDINARIOS'
),
candidates AS (
    SELECT m.movement_id, o.account_number, o.member_id, m.branch_id, m.channel, m.movement_date,
           m.description, m.amount, m.closing_balance
    FROM mv m JOIN ordinary o ON o.account_id = m.account_id
    WHERE m.movement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
      AND m.channel IS NOT NULL AND m.channel <> 'Capitalización Aportes'
      AND m.amount > 64000
)
SELECT c.movement_id, c.account_number, mem.identification, mem.full_name, c.branch_id, c.channel,
       c.movement_date, c.description, c.amount, c.closing_balance,
       printf('Confirm the origin of the deposit of %s by member %s (%s) on %s through %s.',
              coalesce(CAST(c.amount AS VARCHAR), 'null'), coalesce(mem.full_name, 'null'),
              coalesce(mem.identification, 'null'), coalesce(CAST(c.movement_date AS VARCHAR), 'null'),
              coalesce(c.channel, 'null')) AS message
FROM candidates c LEFT JOIN members mem ON mem.member_id = c.member_id
WHERE NOT EXISTS (
    SELECT 1 FROM loans l
    WHERE l.member_id = c.member_id AND l.disbursement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
)
