WITH balances AS (
    SELECT m.member_id, m.identification, m.full_name, m.entry_date, m.branch_id, sum(a.current_balance) AS balance
    FROM members m
    JOIN deposit_accounts a ON a.member_id = m.member_id
    JOIN products p ON p.product_id = a.product_id
    WHERE p.classification = 'AT'
    GROUP BY ALL
),
base AS (
    SELECT bal.member_id, bal.identification, bal.full_name, b.branch_name, bal.balance, bal.entry_date
    FROM balances bal
    JOIN branches b ON b.branch_id = bal.branch_id
    JOIN branches ag ON ag.branch_id = b.parent_id
    WHERE bal.entry_date < DATE '2024-12-31'
),
kept AS (
    SELECT DISTINCT movement_id, account_id FROM movements
    WHERE movement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
      AND (lower(channel) IN ('caja', 'debito automatico', 'distribución de fondos', 'distribuciones',
                              'internet banking', 'pda', 'red', 'red reexpedicion')
           OR (lower(channel) = 'traslados internos' AND document_type IS NOT NULL
               AND lower(document_type) NOT IN ('cobro cuota de manejo td', 'liquidacion intereses depositos',
                                                'retiro de clientes', 'reversos depositos', 'reversos taquilla')))
),
movement_counts AS (
    SELECT a.member_id, count(DISTINCT k.movement_id) AS movement_count
    FROM kept k JOIN deposit_accounts a ON a.account_id = k.account_id
    GROUP BY a.member_id
),
loan_counts AS (
    SELECT member_id, count(*) AS loan_count FROM loans
    WHERE status IN ('0', '7') AND disbursement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
    GROUP BY member_id
),
flags AS (
    SELECT b.*, mc.movement_count, lc.loan_count, t.min_movements,
           CASE WHEN b.balance > 52668 THEN 1 ELSE 0 END AS balance_flag,
           CASE WHEN mc.movement_count >= t.min_movements THEN 1 ELSE 0 END AS movement_flag,
           CASE WHEN lc.loan_count > 0 THEN 1 ELSE 0 END AS loan_flag
    FROM base b
    LEFT JOIN movement_counts mc ON mc.member_id = b.member_id
    LEFT JOIN loan_counts lc ON lc.member_id = b.member_id
    CROSS JOIN (VALUES (1), (4)) AS t(min_movements)
)
SELECT member_id, identification, full_name, branch_name, CAST(balance AS DECIMAL(18,2)) AS balance, entry_date,
       movement_count, loan_count, CAST(balance_flag AS INTEGER) AS balance_flag,
       CAST(movement_flag AS INTEGER) AS movement_flag, CAST(loan_flag AS INTEGER) AS loan_flag,
       CAST(balance_flag + movement_flag + loan_flag AS INTEGER) AS flag_sum,
       CASE WHEN balance_flag + movement_flag + loan_flag > 0 THEN 'Activo' ELSE 'Inactivo' END AS member_status,
       CAST(min_movements AS INTEGER) AS min_movements
FROM flags
