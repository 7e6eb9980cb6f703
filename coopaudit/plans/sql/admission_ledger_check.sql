WITH balances AS (
    SELECT m.member_id, m.identification, m.entry_date, CAST(sum(a.current_balance) AS DECIMAL(18,2)) AS balance
    FROM members m
    JOIN deposit_accounts a ON a.member_id = m.member_id
    JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AT'
    GROUP BY m.member_id, m.identification, m.entry_date
),
new_members AS (
    SELECT *, coalesce(balance < 54512, false) AS below_minimum,
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS person_id
    FROM balances
    WHERE entry_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
),
ledger AS (
    SELECT DISTINCT line_id, account_code, debit, credit,
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS norm_id
    FROM ledger_lines
)
SELECT n.member_id, n.identification, n.balance, n.entry_date, n.below_minimum, l.line_id, l.account_code,
       l.debit, l.credit,
       coalesce(l.account_code = 42300501 AND l.credit IS DISTINCT FROM 7571, false) AS fee_finding,
       coalesce(l.account_code = 2440100101 AND l.credit < 1438, false) AS vat_finding
FROM new_members n LEFT JOIN ledger l ON l.norm_id = n.person_id
