WITH agency_of AS (
    SELECT b.branch_id, p.branch_id AS agency_id
    FROM branches b JOIN branches p ON p.branch_id = b.parent_id
),
parts AS (
    SELECT m.branch_id, 1 AS members, NULL::DECIMAL(18,2) AS contributions, NULL::DECIMAL(18,2) AS savings,
           NULL::DECIMAL(18,2) AS loan_balance
    FROM members m
    UNION ALL
    SELECT a.branch_id, NULL, CASE WHEN p.classification = 'AT' THEN a.current_balance END,
           CASE WHEN p.classification = 'AH' THEN a.current_balance END, NULL
    FROM deposit_accounts a LEFT JOIN products p ON p.product_id = a.product_id
    UNION ALL
    SELECT l.branch_id, NULL, NULL, NULL, l.balance FROM loans l WHERE l.status = '0'
)
SELECT g.agency_id, ag.branch_name AS agency_name, coalesce(sum(parts.members), 0) AS members,
       CAST(coalesce(sum(parts.contributions), 0) AS DECIMAL(18,2)) AS contributions,
       CAST(coalesce(sum(parts.savings), 0) AS DECIMAL(18,2)) AS savings,
       CAST(coalesce(sum(parts.loan_balance), 0) AS DECIMAL(18,2)) AS loan_balance
FROM parts
LEFT JOIN agency_of g ON g.branch_id = parts.branch_id
LEFT JOIN branches ag ON ag.branch_id = g.agency_id
GROUP BY g.agency_id, ag.branch_name
