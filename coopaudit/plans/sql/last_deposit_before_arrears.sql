WITH late AS (
    SELECT p.loan_id, p.position_date, l.member_id, p.days_overdue
    FROM (SELECT DISTINCT ON (loan_id, position_date) loan_id, position_date, days_overdue
          FROM loan_positions ORDER BY loan_id, position_date, recorded_at DESC) p
    JOIN loans l ON l.loan_id = p.loan_id
    WHERE p.days_overdue > 30
), deposits AS (
    SELECT DISTINCT m.movement_id, a.member_id, m.movement_date, m.recorded_at, m.amount
    FROM movements m JOIN deposit_accounts a ON a.account_id = m.account_id
    WHERE m.movement_type = 'C'
      AND (lower(m.channel) IN ('caja', 'debito automatico', 'distribución de fondos', 'distribuciones',
                                'internet banking', 'pda', 'red', 'red reexpedicion')
           OR (lower(m.channel) = 'traslados internos'
               AND lower(m.document_type) NOT IN ('cobro cuota de manejo td', 'liquidacion intereses depositos',
                                                  'retiro de clientes', 'reversos depositos', 'reversos taquilla')))
)
SELECT p.loan_id, p.position_date, p.member_id, p.days_overdue, d.movement_id, d.movement_date, d.amount,
       (p.position_date - d.movement_date)::INT AS days_since
FROM late p LEFT JOIN deposits d ON d.member_id = p.member_id AND d.movement_date < p.position_date
QUALIFY row_number() OVER (PARTITION BY p.loan_id, p.position_date
                           ORDER BY d.movement_date DESC NULLS LAST, d.recorded_at DESC, d.movement_id DESC) = 1
