WITH mv AS (
    SELECT DISTINCT movement_id, account_id, movement_date, movement_type, opening_balance, amount, closing_balance,
           CASE movement_type WHEN 'C' THEN opening_balance + amount WHEN 'D' THEN opening_balance - amount END AS expected_closing
    FROM movements
)
SELECT movement_id, account_id, movement_date, movement_type, opening_balance, amount, closing_balance,
       CAST(expected_closing AS DECIMAL(18,2)) AS expected_closing,
       CAST(closing_balance - expected_closing AS DECIMAL(18,2)) AS difference,
       CASE WHEN closing_balance IS NULL THEN 'missing' ELSE 'mismatch' END AS issue
FROM mv
WHERE closing_balance IS NULL OR closing_balance <> expected_closing
