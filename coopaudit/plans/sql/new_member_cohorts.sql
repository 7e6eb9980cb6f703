WITH joined AS (
    SELECT member_id, branch_id, date_trunc('month', entry_date)::DATE AS month,
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS person_id
    FROM members WHERE year(entry_date) = 2024
),
balances AS (
    SELECT a.member_id, sum(a.current_balance) AS balance
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    JOIN members m ON m.member_id = a.member_id
    WHERE p.classification = 'AT'
    GROUP BY a.member_id
),
payers AS (
    SELECT DISTINCT
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS payer_id
    FROM ledger_lines WHERE account_code = 42300501 AND credit > 0
)
SELECT j.month, j.branch_id, count(*) AS joined,
       count(*) FILTER (WHERE b.balance >= 54512) AS funded,
       count(*) FILTER (WHERE j.person_id IN (SELECT payer_id FROM payers WHERE payer_id IS NOT NULL)) AS fee_paid
FROM joined j LEFT JOIN balances b ON b.member_id = j.member_id
GROUP BY j.month, j.branch_id
