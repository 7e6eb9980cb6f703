WITH once AS (
    SELECT DISTINCT account_id, movement_id, movement_date, recorded_at, opening_balance,
           coalesce(closing_balance, opening_balance + CASE WHEN movement_type = 'C' THEN amount ELSE -amount END) AS balance
    FROM movements
), last_of_day AS (
    SELECT DISTINCT ON (account_id, movement_date) account_id, movement_date, balance
    FROM once ORDER BY account_id, movement_date, recorded_at DESC, movement_id DESC
), starts AS (
    SELECT DISTINCT ON (account_id) account_id, opening_balance FROM once ORDER BY account_id, movement_date, recorded_at, movement_id
), days AS (
    SELECT s.account_id, s.opening_balance, d.day::DATE AS day
    FROM starts s, generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) d(day)
), daily AS (
    SELECT d.account_id, d.day, coalesce(l.balance, d.opening_balance)::DECIMAL(18,2) AS balance
    FROM days d ASOF LEFT JOIN last_of_day l ON l.account_id = d.account_id AND l.movement_date <= d.day
)
SELECT account_id, date_trunc('month', day)::DATE AS month, max_by(balance, day) AS closing_balance,
       sum(balance)::DOUBLE / count(*) AS average_balance, min(balance) AS lowest_balance
FROM daily GROUP BY ALL
