WITH positions AS (
    SELECT p.loan_id, l.product_id, p.position_date, p.days_overdue > 30 AS late,
           datediff('month', l.disbursement_date, p.position_date)::INT AS age_months
    FROM (SELECT DISTINCT ON (loan_id, position_date) * FROM loan_positions ORDER BY loan_id, position_date, recorded_at DESC) p
    JOIN loans l ON l.loan_id = p.loan_id
    WHERE p.position_date = last_day(p.position_date) AND date_trunc('month', p.position_date) >= date_trunc('month', l.disbursement_date)
), at_risk AS (
    SELECT *
    FROM positions p
    WHERE EXISTS (SELECT 1 FROM positions q WHERE q.loan_id = p.loan_id AND q.position_date = last_day(p.position_date - INTERVAL 1 MONTH))
      AND NOT EXISTS (SELECT 1 FROM positions q WHERE q.loan_id = p.loan_id AND q.position_date < p.position_date AND q.late)
), ages AS (
    SELECT product_id, age_months, count(*) AS at_risk, count(*) FILTER (WHERE late) AS entered FROM at_risk GROUP BY ALL
)
SELECT a.product_id, a.age_months, a.at_risk, a.entered,
       (SELECT product(1 - b.entered / b.at_risk) FROM ages b WHERE b.product_id = a.product_id AND b.age_months <= a.age_months) AS free_share
FROM ages a
