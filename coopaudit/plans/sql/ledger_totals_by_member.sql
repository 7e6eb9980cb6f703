WITH lines AS (
    SELECT DISTINCT line_id, identification, account_code, debit, credit FROM ledger_lines
), readable AS (
    SELECT CASE WHEN regexp_full_match(trim(identification, ' '), '[0-9]+(\.0+)?')
                THEN regexp_replace(regexp_extract(trim(identification, ' '), '^[0-9]+'), '^0+([0-9])', '\1') END AS identification,
           account_code, debit, credit
    FROM lines
)
SELECT identification, account_code, count(*) AS line_count,
       CAST(sum(debit) AS DECIMAL(18, 2)) AS debit_total, CAST(sum(credit) AS DECIMAL(18, 2)) AS credit_total
FROM readable
GROUP BY identification, account_code
