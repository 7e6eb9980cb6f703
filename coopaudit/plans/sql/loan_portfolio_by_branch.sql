SELECT l.branch_id, any_value(b.branch_name) AS branch_name, lower(l.loan_type) AS loan_type, count(*) AS loan_count,
       CAST(sum(l.principal) AS DECIMAL(18,2)) AS principal_total, CAST(sum(l.balance) AS DECIMAL(18,2)) AS balance_total
FROM loans l LEFT JOIN branches b ON b.branch_id = l.branch_id
WHERE l.status = '0'
GROUP BY l.branch_id, lower(l.loan_type)
