WITH linked AS (
    SELECT c.card_number, c.identification, c.savings_account, a.account_id,
           CASE WHEN regexp_full_match(trim(c.identification), '[0-9]+(\.0+)?')
                THEN coalesce(nullif(ltrim(regexp_extract(trim(c.identification), '^[0-9]+'), '0'), ''), '0') END AS card_id,
           CASE WHEN regexp_full_match(trim(m.identification), '[0-9]+(\.0+)?')
                THEN coalesce(nullif(ltrim(regexp_extract(trim(m.identification), '^[0-9]+'), '0'), ''), '0') END AS owner_id
    FROM cards c
    LEFT JOIN deposit_accounts a ON a.account_number = '0' || c.savings_account
    LEFT JOIN members m ON m.member_id = a.member_id
),
reasons AS (
    SELECT *, CASE WHEN savings_account IS NULL THEN 'missing'
                   WHEN account_id IS NULL THEN 'unknown'
                   WHEN NOT coalesce(card_id = owner_id, false) THEN 'other_holder' END AS reason
    FROM linked
)
SELECT card_number, identification, savings_account, account_id, reason FROM reasons WHERE reason IS NOT NULL
