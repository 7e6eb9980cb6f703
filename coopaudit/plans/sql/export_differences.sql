WITH before AS (
    SELECT DISTINCT * EXCLUDE (recorded_at) FROM movements WHERE movement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
), after AS (
    SELECT DISTINCT * EXCLUDE (recorded_at) FROM movements_reexport WHERE movement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
), paired AS (
    SELECT coalesce(b.movement_id, a.movement_id) AS movement_id,
           CASE WHEN b.movement_id IS NULL THEN 'added' WHEN a.movement_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           list_filter([
               CASE WHEN b.account_id IS DISTINCT FROM a.account_id THEN 'account_id' END,
               CASE WHEN b.amount IS DISTINCT FROM a.amount THEN 'amount' END,
               CASE WHEN b.branch_id IS DISTINCT FROM a.branch_id THEN 'branch_id' END,
               CASE WHEN b.channel IS DISTINCT FROM a.channel THEN 'channel' END,
               CASE WHEN b.closing_balance IS DISTINCT FROM a.closing_balance THEN 'closing_balance' END,
               CASE WHEN b.description IS DISTINCT FROM a.description THEN 'description' END,
               CASE WHEN b.document_number IS DISTINCT FROM a.document_number THEN 'document_number' END,
               CASE WHEN b.document_type IS DISTINCT FROM a.document_type THEN 'document_type' END,
               CASE WHEN b.frozen_amount IS DISTINCT FROM a.frozen_amount THEN 'frozen_amount' END,
               CASE WHEN b.movement_date IS DISTINCT FROM a.movement_date THEN 'movement_date' END,
               CASE WHEN b.movement_type IS DISTINCT FROM a.movement_type THEN 'movement_type' END,
               CASE WHEN b.opening_balance IS DISTINCT FROM a.opening_balance THEN 'opening_balance' END,
               CASE WHEN b.voucher IS DISTINCT FROM a.voucher THEN 'voucher' END
           ], lambda c: c IS NOT NULL) AS differing,
           b.amount AS amount_before, a.amount AS amount_after
    FROM before b FULL JOIN after a ON a.movement_id = b.movement_id
)
SELECT movement_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns, amount_before, amount_after
FROM paired
WHERE change <> 'changed' OR len(differing) > 0
