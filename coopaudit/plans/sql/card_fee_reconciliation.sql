WITH due AS (
    SELECT card_number, fee_month, count(*) AS fee_rows, coalesce(max(amount), 0) AS due_amount
    FROM card_fees WHERE status IS DISTINCT FROM 'No Procesado'
    GROUP BY ALL
), charged AS (
    SELECT card_number, fee_month, count(*) AS charges, coalesce(sum(amount), 0) AS charged_total
    FROM (SELECT DISTINCT posting_id, card_number, fee_month, amount, result FROM card_fee_postings)
    WHERE lower(trim(result, ' ')) = 'aplicado'
    GROUP BY ALL
), paired AS (
    SELECT coalesce(d.card_number, c.card_number) AS card_number, coalesce(d.fee_month, c.fee_month) AS fee_month,
           coalesce(fee_rows, 0) AS fee_rows, coalesce(due_amount, 0) AS due_amount,
           coalesce(charges, 0) AS charges, coalesce(charged_total, 0) AS charged_total
    FROM due d
    FULL JOIN charged c ON c.card_number IS NOT DISTINCT FROM d.card_number AND c.fee_month IS NOT DISTINCT FROM d.fee_month
)
SELECT card_number, fee_month, fee_rows, CAST(due_amount AS DECIMAL(18, 2)) AS due_amount, charges,
       CAST(charged_total AS DECIMAL(18, 2)) AS charged_total,
       CAST(charged_total - due_amount AS DECIMAL(18, 2)) AS difference,
       CASE WHEN fee_rows = 0 THEN 'undue' WHEN charges = 0 THEN 'missing' WHEN charges > 1 THEN 'doubled'
            WHEN charged_total <> due_amount THEN 'amount' ELSE 'matched' END AS finding
FROM paired
