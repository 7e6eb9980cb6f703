WITH qualifying AS (
    SELECT l.* FROM loans l
    JOIN products p ON p.product_id = l.product_id
    JOIN branches b ON b.branch_id = l.branch_id
    WHERE l.status = '0' AND l.start_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND upper(p.product_name) LIKE '%APORTES%'
)
SELECT q.member_id, m.identification, m.full_name, CAST(sum(q.amount_financed) AS DECIMAL(18,2)) AS financed_total,
       count(*) AS loan_count, arg_min_null(q.branch_id, q.loan_id) AS branch_id,
       arg_min_null(q.principal, q.loan_id) AS principal, arg_min_null(q.disbursement_date, q.loan_id) AS disbursement_date,
       arg_min_null(q.balance, q.loan_id) AS loan_balance
FROM qualifying q JOIN members m ON m.member_id = q.member_id
GROUP BY q.member_id, m.identification, m.full_name
