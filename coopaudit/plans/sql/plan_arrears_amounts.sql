WITH plans AS (
    SELECT a.account_id, m.identification, m.full_name, a.start_date, a.periodic_instalment, a.current_balance,
           CASE WHEN a.periodic_instalment <> 0 THEN CAST(a.current_balance AS DOUBLE) / CAST(a.periodic_instalment AS DOUBLE) END AS paid,
           CAST(round_even(date_diff('day', a.start_date, DATE '2024-12-31') / 365.2425 * 12, 0) AS BIGINT) AS due_instalments
    FROM deposit_accounts a
    JOIN products p ON p.product_id = a.product_id
    LEFT JOIN members m ON m.member_id = a.member_id
    WHERE p.product_name = 'PLAN APORTES MENSUAL' AND lower(a.status) = 'activo' AND a.start_date < DATE '2024-12-31'
),
behind AS (
    SELECT *, CAST(floor(coalesce(current_balance, 0) / periodic_instalment) AS BIGINT) AS paid_instalments
    FROM plans
    WHERE NOT (coalesce(paid >= due_instalments, false) OR coalesce(periodic_instalment = 0 AND current_balance > 0, false))
      AND periodic_instalment > 0
)
SELECT account_id, identification, full_name, periodic_instalment, current_balance, due_instalments, paid_instalments,
       greatest(due_instalments - paid_instalments, 0) AS missing_instalments,
       CAST(due_instalments * periodic_instalment - coalesce(current_balance, 0) AS DECIMAL(18,2)) AS amount_owed
FROM behind
WHERE due_instalments * periodic_instalment - coalesce(current_balance, 0) > 0
