WITH flagged AS (
    SELECT a.*,
        CASE
            WHEN a.status = 'Pendiente' THEN 'pending'
            WHEN a.status = 'Activo' AND a.current_balance = 0 AND a.withdrawal_balance = 0 THEN 'unfunded'
        END AS finding
    FROM deposit_accounts a
    WHERE a.start_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
)
SELECT f.account_id, f.account_number, f.member_id, m.identification, m.full_name, p.product_name, f.status,
       f.start_date, f.current_balance, f.withdrawal_balance, f.finding,
       printf(CASE WHEN f.finding = 'pending'
                   THEN 'Account %s of %s (%s), opened on %s, is still pending: resolve it.'
                   ELSE 'Account %s of %s (%s), opened on %s, is active with no balance: fund it.' END,
              coalesce(f.account_number, 'null'), coalesce(m.full_name, 'null'), coalesce(m.identification, 'null'),
              coalesce(CAST(f.start_date AS VARCHAR), 'null')) AS message
FROM flagged f
LEFT JOIN members m ON m.member_id = f.member_id
LEFT JOIN products p ON p.product_id = f.product_id
WHERE f.finding IS NOT NULL
