SELECT movement_id, row_number() OVER (ORDER BY movement_date, recorded_at, movement_id) AS seq
FROM (SELECT DISTINCT movement_id, movement_date, recorded_at FROM movements)
