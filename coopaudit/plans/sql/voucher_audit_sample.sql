WITH moves AS (
    SELECT DISTINCT movement_id, account_id, movement_date, voucher, document_number, amount
    FROM movements WHERE amount > 0
), totals AS (
    SELECT *, CAST(sum(amount) OVER (ORDER BY movement_id) AS DECIMAL(28, 2)) AS running_total FROM moves
), points AS (
    SELECT 5000000 + 10000000 * unnest(range(0, (SELECT CAST(max(running_total) // 10000000 + 1 AS BIGINT) FROM totals))) AS point
)
SELECT t.movement_id, t.account_id, t.movement_date, t.voucher, t.document_number, t.amount, t.running_total,
       count(*) AS points
FROM totals t
JOIN points p ON p.point <= t.running_total AND p.point > t.running_total - t.amount
GROUP BY ALL
