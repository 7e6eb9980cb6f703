WITH plans AS (
    SELECT a.account_id, m.identification, m.full_name, a.start_date, a.periodic_instalment, a.current_balance
    FROM deposit_accounts a
    JOIN products p ON p.product_id = a.product_id
    LEFT JOIN members m ON m.member_id = a.member_id
    WHERE p.product_name = 'PLAN APORTES MENSUAL' AND lower(a.status) = 'activo' AND a.start_date < DATE '2024-12-31'
),
measured AS (
    SELECT *,
        CASE WHEN periodic_instalment <> 0 THEN CAST(current_balance AS DOUBLE) / CAST(periodic_instalment AS DOUBLE) END AS paid_instalments,
        CAST(round_even(date_diff('day', start_date, DATE '2024-12-31') / 365.2425 * 12, 0) AS BIGINT) AS due_instalments
    FROM plans
)
SELECT account_id, identification, full_name, start_date, periodic_instalment, current_balance, paid_instalments,
       due_instalments,
       CASE WHEN coalesce(paid_instalments >= due_instalments, false)
                 OR coalesce(periodic_instalment = 0 AND current_balance > 0, false)
            THEN 'Al dia' ELSE 'Atrasado' END AS plan_status
FROM measured
