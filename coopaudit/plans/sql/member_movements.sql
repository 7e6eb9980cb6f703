WITH kept AS (
    SELECT DISTINCT movement_id, movement_date, account_id, branch_id, channel, document_type, voucher, movement_type, amount
    FROM movements
    WHERE movement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
      AND (lower(channel) IN ('caja', 'debito automatico', 'distribución de fondos', 'distribuciones',
                              'internet banking', 'pda', 'red', 'red reexpedicion')
           OR (lower(channel) = 'traslados internos' AND document_type IS NOT NULL
               AND lower(document_type) NOT IN ('cobro cuota de manejo td', 'liquidacion intereses depositos',
                                                'retiro de clientes', 'reversos depositos', 'reversos taquilla')))
)
SELECT k.movement_id, k.movement_date, k.account_id, a.account_number, p.product_name, a.member_id, m.identification,
       k.channel, k.document_type, k.voucher, k.movement_type, k.amount, mb.branch_name AS movement_branch,
       ab.branch_name AS account_branch, memb.branch_name AS member_branch
FROM kept k
LEFT JOIN deposit_accounts a ON a.account_id = k.account_id
LEFT JOIN products p ON p.product_id = a.product_id
LEFT JOIN members m ON m.member_id = a.member_id
LEFT JOIN branches mb ON mb.branch_id = k.branch_id
LEFT JOIN branches ab ON ab.branch_id = a.branch_id
LEFT JOIN branches memb ON memb.branch_id = m.branch_id
