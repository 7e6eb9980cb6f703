WITH ledger AS (
    SELECT DISTINCT line_id, account_code, document_number, credit,
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS norm_id
    FROM ledger_lines
),
people AS (
    SELECT member_id, identification, full_name, entry_date, linkage,
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS person_id
    FROM members
    WHERE entry_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
      AND linkage LIKE '%Socio%' AND linkage LIKE '%Cliente%'
),
accounts AS (
    SELECT a.member_id, a.account_id, a.current_balance
    FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
    WHERE p.product_name = 'APORTES ORDINARIOS' AND a.status = 'Activo'
),
joined AS (
    SELECT pe.*, f.line_id AS fee_line_id, f.credit AS fee_credit, f.document_number,
           v.line_id AS vat_line_id, v.credit AS vat_credit, ac.account_id, ac.current_balance
    FROM people pe
    LEFT JOIN ledger f ON f.account_code = 42300501 AND f.norm_id = pe.person_id
    LEFT JOIN ledger v ON v.account_code = 2440100101 AND v.norm_id = pe.person_id AND v.document_number = f.document_number
    LEFT JOIN accounts ac ON ac.member_id = pe.member_id
),
judged AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(fee_credit >= 7315, false) THEN 'fee'
            WHEN NOT coalesce(current_balance >= 49687, false) THEN 'balance'
            WHEN coalesce(vat_credit < 0.19 * fee_credit - 20, false) THEN 'vat'
        END AS finding
    FROM joined
    WHERE NOT coalesce(current_balance >= 49687 AND fee_credit >= 7315
                       AND vat_credit >= 0.19 * fee_credit - 20 AND vat_credit < 0.19 * fee_credit + 20, false)
)
SELECT member_id, identification, full_name, entry_date, linkage, fee_line_id, fee_credit, document_number,
       vat_line_id, vat_credit, account_id, current_balance, finding,
       CASE finding
           WHEN 'fee' THEN printf('Member %s (%s), joined on %s: the admission fee %s is below the required amount.',
                                  coalesce(full_name, 'null'), coalesce(identification, 'null'),
                                  coalesce(CAST(entry_date AS VARCHAR), 'null'), coalesce(CAST(fee_credit AS VARCHAR), 'null'))
           WHEN 'balance' THEN printf('Member %s (%s), joined on %s: pay in the joining contribution.',
                                      coalesce(full_name, 'null'), coalesce(identification, 'null'),
                                      coalesce(CAST(entry_date AS VARCHAR), 'null'))
           WHEN 'vat' THEN printf('Member %s (%s), joined on %s: VAT %s is below 19%% of the admission fee %s.',
                                  coalesce(full_name, 'null'), coalesce(identification, 'null'),
                                  coalesce(CAST(entry_date AS VARCHAR), 'null'), coalesce(CAST(vat_credit AS VARCHAR), 'null'),
                                  coalesce(CAST(fee_credit AS VARCHAR), 'null'))
       END AS message
FROM judged
