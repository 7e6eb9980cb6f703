SELECT l.loan_id, l.loan_number, l.member_id, m.identification, m.full_name, b.branch_name, p.product_name, l.status,
       CASE lower(l.loan_type) WHEN 'c' THEN 'consumo' WHEN 'l' THEN 'comercial' WHEN 'h' THEN 'hipotecario'
            WHEN 'm' THEN 'microcrédito' END AS loan_type_label,
       l.disbursement_date, l.principal, l.amount_financed, l.balance, l.instalment, l.term_months, l.monthly_rate,
       l.payment_method, l.restructured, l.adviser
FROM loans l
LEFT JOIN members m ON m.member_id = l.member_id
LEFT JOIN branches b ON b.branch_id = l.branch_id
LEFT JOIN products p ON p.product_id = l.product_id
WHERE l.status IN ('0', '7') AND l.disbursement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
