WITH mv AS (SELECT DISTINCT movement_id, account_id, movement_date, recorded_at, opening_balance, closing_balance FROM movements),
ordered AS (
    SELECT *,
        lag(movement_id) OVER w AS previous_movement_id,
        lag(closing_balance) OVER w AS previous_closing
    FROM mv
    WINDOW w AS (PARTITION BY account_id ORDER BY movement_date, recorded_at, movement_id)
)
SELECT movement_id, account_id, movement_date, previous_movement_id, previous_closing, opening_balance,
       CAST(opening_balance - previous_closing AS DECIMAL(18,2)) AS gap
FROM ordered
WHERE previous_movement_id IS NOT NULL AND (previous_closing IS NULL OR opening_balance <> previous_closing)
