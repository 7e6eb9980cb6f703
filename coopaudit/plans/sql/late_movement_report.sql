SELECT DISTINCT movement_id, account_id, movement_date, recorded_at,
       CAST(date_diff('day', movement_date, CAST(recorded_at AS DATE)) AS INTEGER) AS days_late,
       year(recorded_at) > year(movement_date) AS crosses_year
FROM movements
WHERE date_diff('day', movement_date, CAST(recorded_at AS DATE)) > 1
