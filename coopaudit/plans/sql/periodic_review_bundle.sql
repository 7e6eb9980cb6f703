WITH counts AS (
SELECT 'unexplained_deposits_by_dates' AS review, count(*) AS finding_count FROM (
    WITH mv AS (SELECT DISTINCT * FROM movements),
    contribution AS (
        SELECT a.account_id, a.member_id, p.product_name
        FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
        WHERE p.product_name IN ('APORTES ORDINARIOS', 'APORTES CAMPAÑA')
    )
    SELECT m.movement_id, m.account_id, mem.identification, mem.full_name, c.product_name, m.channel,
           m.movement_date, m.amount, m.closing_balance,
           printf('Deposit of %s by member %s (%s) on %s through %s has no loan disbursement behind it.',
                  coalesce(CAST(m.amount AS VARCHAR), 'null'), coalesce(mem.full_name, 'null'),
                  coalesce(mem.identification, 'null'), coalesce(CAST(m.movement_date AS VARCHAR), 'null'),
                  coalesce(m.channel, 'null')) AS message
    FROM mv m
    JOIN contribution c ON c.account_id = m.account_id
    LEFT JOIN members mem ON mem.member_id = c.member_id
    WHERE m.channel IS DISTINCT FROM 'Capitalización Aportes'
      AND m.amount > 80000
      AND (m.closing_balance < 400000 OR m.closing_balance > 420000)
      AND NOT EXISTS (
          SELECT 1 FROM loans l
          WHERE l.member_id = c.member_id
            AND l.disbursement_date IN (SELECT movement_date FROM movements)
      )
) AS q
UNION ALL
SELECT 'early_cancellations' AS review, count(*) AS finding_count FROM (
    WITH mv AS (SELECT DISTINCT * FROM movements)
    SELECT m.movement_id, m.account_id, a.account_number, mem.identification, mem.full_name, p.product_name,
           m.movement_date, a.start_date, a.maturity_date, m.amount, m.opening_balance, m.closing_balance,
           printf('Was the cancellation of account %s of %s (%s) on %s, before its maturity on %s, authorized?',
                  coalesce(a.account_number, 'null'), coalesce(mem.full_name, 'null'),
                  coalesce(mem.identification, 'null'), coalesce(CAST(m.movement_date AS VARCHAR), 'null'),
                  coalesce(CAST(a.maturity_date AS VARCHAR), 'null')) AS message
    FROM mv m
    JOIN deposit_accounts a ON a.account_id = m.account_id
    LEFT JOIN products p ON p.product_id = a.product_id
    LEFT JOIN members mem ON mem.member_id = a.member_id
    WHERE a.product_id BETWEEN 41 AND 47
      AND NOT (
          coalesce(m.movement_date = a.start_date, false)
          OR coalesce(date_diff('day', m.movement_date, a.maturity_date) <= 0, false)
          OR coalesce(m.closing_balance > 0 AND m.closing_balance >= m.opening_balance, false)
          OR coalesce(m.opening_balance + m.amount = m.closing_balance, false)
      )
) AS q
UNION ALL
SELECT 'movement_exceptions' AS review, count(*) AS finding_count FROM (
    WITH mv AS (SELECT DISTINCT * FROM movements),
    contribution AS (
        SELECT a.account_id, a.member_id, p.product_name
        FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
        WHERE p.product_name IN ('APORTES ORDINARIOS', 'APORTES CAMPAÑA')
    ),
    deposits AS (
        SELECT 'deposit' AS review, m.movement_id, m.account_id, mem.identification, mem.full_name, c.product_name,
               m.channel, m.movement_date, m.amount, CAST(NULL AS DECIMAL(18,2)) AS opening_balance, m.closing_balance,
               printf('Deposit of %s by member %s (%s) on %s through %s has no loan disbursement behind it.',
                      coalesce(CAST(m.amount AS VARCHAR), 'null'), coalesce(mem.full_name, 'null'),
                      coalesce(mem.identification, 'null'), coalesce(CAST(m.movement_date AS VARCHAR), 'null'),
                      coalesce(m.channel, 'null')) AS message
        FROM mv m
        JOIN contribution c ON c.account_id = m.account_id
        LEFT JOIN members mem ON mem.member_id = c.member_id
        WHERE m.channel IS DISTINCT FROM 'Capitalización Aportes'
          AND m.amount > 80000
          AND (m.closing_balance < 400000 OR m.closing_balance > 420000)
          AND NOT EXISTS (
              SELECT 1 FROM loans l
              WHERE l.member_id = c.member_id AND l.disbursement_date IN (SELECT movement_date FROM movements)
          )
    ),
    cancellations AS (
        SELECT 'early_cancellation' AS review, m.movement_id, m.account_id, mem.identification, mem.full_name,
               p.product_name, CAST(NULL AS VARCHAR) AS channel, m.movement_date, m.amount, m.opening_balance,
               m.closing_balance,
               printf('Was the cancellation of account %s of %s (%s) on %s, before its maturity on %s, authorized?',
                      coalesce(a.account_number, 'null'), coalesce(mem.full_name, 'null'),
                      coalesce(mem.identification, 'null'), coalesce(CAST(m.movement_date AS VARCHAR), 'null'),
                      coalesce(CAST(a.maturity_date AS VARCHAR), 'null')) AS message
        FROM mv m
        JOIN deposit_accounts a ON a.account_id = m.account_id
        LEFT JOIN products p ON p.product_id = a.product_id
        LEFT JOIN members mem ON mem.member_id = a.member_id
        WHERE a.product_id BETWEEN 41 AND 47
          AND NOT (
              coalesce(m.movement_date = a.start_date, false)
              OR coalesce(date_diff('day', m.movement_date, a.maturity_date) <= 0, false)
              OR coalesce(m.closing_balance > 0 AND m.closing_balance >= m.opening_balance, false)
              OR coalesce(m.opening_balance + m.amount = m.closing_balance, false)
          )
    )
    SELECT * FROM deposits
    UNION ALL
    SELECT * FROM cancellations
) AS q
UNION ALL
SELECT 'onboarding_exceptions' AS review, count(*) AS finding_count FROM (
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
) AS q
UNION ALL
SELECT 'pending_or_unfunded_accounts' AS review, count(*) AS finding_count FROM (
    WITH flagged AS (
        SELECT a.*,
            CASE
                WHEN a.status = 'Pendiente' THEN 'pending'
                WHEN a.status = 'Activo' AND a.current_balance = 0 AND a.withdrawal_balance = 0 THEN 'unfunded'
            END AS finding
        FROM deposit_accounts a
        WHERE a.start_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
    )
    SELECT f.account_id, f.account_number, f.member_id, m.identification, m.full_name, p.product_name, f.status,
           f.start_date, f.current_balance, f.withdrawal_balance, f.finding,
           printf(CASE WHEN f.finding = 'pending'
                       THEN 'Account %s of %s (%s), opened on %s, is still pending: resolve it.'
                       ELSE 'Account %s of %s (%s), opened on %s, is active with no balance: fund it.' END,
                  coalesce(f.account_number, 'null'), coalesce(m.full_name, 'null'), coalesce(m.identification, 'null'),
                  coalesce(CAST(f.start_date AS VARCHAR), 'null')) AS message
    FROM flagged f
    LEFT JOIN members m ON m.member_id = f.member_id
    LEFT JOIN products p ON p.product_id = f.product_id
    WHERE f.finding IS NOT NULL
) AS q
UNION ALL
SELECT 'third_party_membership' AS review, count(*) AS finding_count FROM (
    WITH deposits AS (
        SELECT account_id, member_id, string_split(third_party_ids, ',') AS items
        FROM deposit_accounts
        WHERE product_id BETWEEN 46 AND 49
          AND start_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
          AND third_party_ids IS NOT NULL
    ),
    items AS (
        SELECT account_id, member_id, trim(unnest(items)) AS third_party_id, generate_subscripts(items, 1) AS position
        FROM deposits
    ),
    holders AS (
        SELECT DISTINCT
            CASE WHEN regexp_full_match(trim(m.identification), '[0-9]+(\.0+)?')
                 THEN coalesce(nullif(ltrim(regexp_extract(trim(m.identification), '^[0-9]+'), '0'), ''), '0') END AS holder_id
        FROM members m
        WHERE m.member_id IN (
            SELECT a.member_id FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
            WHERE p.product_name = 'APORTES ORDINARIOS' AND a.status = 'Activo'
        )
    )
    SELECT i.account_id, m.identification, CAST(i.position AS INTEGER) AS position, i.third_party_id,
           EXISTS (
               SELECT 1 FROM holders h
               WHERE h.holder_id = CASE WHEN regexp_full_match(trim(i.third_party_id), '[0-9]+(\.0+)?')
                     THEN coalesce(nullif(ltrim(regexp_extract(trim(i.third_party_id), '^[0-9]+'), '0'), ''), '0') END
           ) AS is_member
    FROM items i LEFT JOIN members m ON m.member_id = i.member_id
    WHERE i.third_party_id <> ''
) AS q WHERE NOT is_member
)
SELECT review, finding_count,
       CASE WHEN finding_count = 0 THEN 'No findings for this review.' END AS note
FROM counts
