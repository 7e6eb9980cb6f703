SELECT l.member_id, any_value(m.identification) AS identification, count(*) AS loan_count,
       CAST(sum(l.amount_financed) AS DECIMAL(18,2)) AS financed_total,
       CAST(sum(l.balance) AS DECIMAL(18,2)) AS balance_total
FROM loans l LEFT JOIN members m ON m.member_id = l.member_id
WHERE l.status = '0'
  AND NOT EXISTS (
      SELECT 1 FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
      WHERE p.classification = 'AT' AND a.member_id = l.member_id
  )
GROUP BY l.member_id
