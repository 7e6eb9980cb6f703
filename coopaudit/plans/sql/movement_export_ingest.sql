SELECT DISTINCT m.movement_id, m.account_id, m.branch_id, m.channel, m.document_type, m.voucher, m.document_number,
       m.movement_date, m.recorded_at, m.description, m.movement_type, m.amount, m.opening_balance, m.closing_balance,
       m.frozen_amount
FROM movements m
WHERE m.account_id IN (SELECT account_id FROM deposit_accounts)
  AND m.movement_type IN ('C', 'D')
  AND m.amount > 0
