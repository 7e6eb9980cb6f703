WITH versions AS (SELECT DISTINCT * FROM loan_positions)
SELECT loan_id, position_date, count(DISTINCT recorded_at) AS versions,
       arg_min(days_overdue, recorded_at) AS first_days_overdue, min(recorded_at) AS first_recorded_at,
       arg_max(days_overdue, recorded_at) AS last_days_overdue, max(recorded_at) AS last_recorded_at
FROM versions
GROUP BY loan_id, position_date
HAVING count(DISTINCT recorded_at) > 1
