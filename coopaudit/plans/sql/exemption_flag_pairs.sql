WITH exemption_values AS (SELECT DISTINCT tax_exempt AS other_value FROM deposit_accounts WHERE tax_exempt IS NOT NULL),
plans AS (
    SELECT a.account_id, a.tax_exempt
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.product_name = 'PLAN APORTES MENSUAL' AND a.status = 'Activo'
)
SELECT p.account_id, p.tax_exempt, v.other_value
FROM plans p LEFT JOIN exemption_values v ON v.other_value <> p.tax_exempt
