WITH deposits AS (
    SELECT DISTINCT m.movement_id, a.member_id, m.movement_date, m.amount
    FROM movements m
    JOIN deposit_accounts a ON a.account_id = m.account_id
    JOIN products p ON p.product_id = a.product_id
    WHERE m.movement_type = 'C' AND p.classification = 'AT' AND m.channel IS DISTINCT FROM 'Capitalización Aportes'
)
SELECT member_id, date_trunc('month', movement_date)::DATE AS month, count(*) AS deposit_count,
       CAST(sum(amount) AS DECIMAL(18,2)) AS deposit_amount, max(amount) AS largest_deposit
FROM deposits
GROUP BY ALL
