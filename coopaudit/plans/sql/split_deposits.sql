WITH small AS (
    SELECT DISTINCT m.movement_id, a.member_id, m.movement_date, m.amount
    FROM movements m
    JOIN deposit_accounts a ON a.account_id = m.account_id
    JOIN products p ON p.product_id = a.product_id
    WHERE m.movement_type = 'C' AND m.amount > 0 AND m.amount <= 64000 AND p.product_name = 'APORTES ORDINARIOS'
      AND m.channel IS NOT NULL AND m.channel <> 'Capitalización Aportes'
), days AS (SELECT DISTINCT member_id, movement_date AS day FROM small)
SELECT d.member_id, d.day, min(s.movement_date) AS first_day, count(*) AS deposit_count,
       CAST(sum(s.amount) AS DECIMAL(18, 2)) AS deposit_total
FROM days d
JOIN small s ON s.member_id = d.member_id AND s.movement_date BETWEEN d.day - 6 AND d.day
GROUP BY d.member_id, d.day
HAVING sum(s.amount) > 64000
