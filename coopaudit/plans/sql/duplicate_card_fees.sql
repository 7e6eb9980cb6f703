SELECT card_number, fee_month, count(*) AS fee_rows,
       count(*) FILTER (WHERE lower(trim(status)) = 'procesado') AS processed_rows,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'procesado'), 0) AS DECIMAL(18,2)) AS amount_total
FROM card_fees
GROUP BY card_number, fee_month
HAVING count(*) > 1
