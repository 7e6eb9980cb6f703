WITH mv AS (SELECT DISTINCT * FROM movements),
contribution AS (
    SELECT a.account_id, a.member_id, p.product_name
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.product_name IN ('APORTES ORDINARIOS', 'APORTES CAMPAÑA')
),
deposits AS (
    SELECT 'deposit' AS review, m.movement_id, m.account_id, mem.identification, mem.full_name, c.product_name,
           m.channel, m.movement_date, m.amount, CAST(NULL AS DECIMAL(18,2)) AS opening_balance, m.closing_balance,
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
          WHERE l.member_id = c.member_id AND l.disbursement_date IN (SELECT movement_date FROM movements)
      )
),
cancellations AS (
    SELECT 'early_cancellation' AS review, m.movement_id, m.account_id, mem.identification, mem.full_name,
           p.product_name, CAST(NULL AS VARCHAR) AS channel, m.movement_date, m.amount, m.opening_balance,
           m.closing_balance,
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
)
SELECT * FROM deposits
UNION ALL
SELECT * FROM cancellations
