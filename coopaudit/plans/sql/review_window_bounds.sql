WITH per_movement AS (
    SELECT movement_id, count(*) AS copies, min(movement_date) AS movement_date,
           max(CASE WHEN CAST(recorded_at AS DATE) > movement_date THEN 1 ELSE 0 END) AS late
    FROM movements GROUP BY movement_id
)
SELECT min(movement_date) AS first_movement_date, max(movement_date) AS last_movement_date,
       count(*) AS movement_count, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(late), 0) AS BIGINT) AS late_rows
FROM per_movement
