WITH mv AS (SELECT DISTINCT movement_id, movement_date, movement_type, amount FROM movements),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))
SELECT d.day,
       count(mv.movement_id) FILTER (WHERE mv.movement_type = 'C') AS credit_count,
       CAST(coalesce(sum(mv.amount) FILTER (WHERE mv.movement_type = 'C'), 0) AS DECIMAL(18,2)) AS credit_amount,
       count(mv.movement_id) FILTER (WHERE mv.movement_type = 'D') AS debit_count,
       CAST(coalesce(sum(mv.amount) FILTER (WHERE mv.movement_type = 'D'), 0) AS DECIMAL(18,2)) AS debit_amount
FROM days d LEFT JOIN mv ON mv.movement_date = d.day
GROUP BY d.day
