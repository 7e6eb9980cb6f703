SELECT movement_id, count(*) AS copies, count(DISTINCT m) = 1 AS identical,
       arg_min_null(account_id, recorded_at) AS account_id, arg_min_null(movement_date, recorded_at) AS movement_date
FROM (SELECT movement_id, account_id, movement_date, recorded_at, m FROM movements m)
GROUP BY movement_id
HAVING count(*) > 1
