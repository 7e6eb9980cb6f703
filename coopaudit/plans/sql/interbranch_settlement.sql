WITH cash AS (
    SELECT DISTINCT m.movement_id, m.branch_id AS posted_at, a.branch_id AS owner,
           CAST(date_trunc('month', m.movement_date) AS DATE) AS month,
           CASE m.movement_type WHEN 'C' THEN m.amount ELSE -m.amount END AS held
    FROM movements m
    JOIN deposit_accounts a ON a.account_id = m.account_id
    WHERE m.channel = 'Caja' AND m.movement_type IN ('C', 'D') AND m.branch_id <> a.branch_id
), sides AS (
    SELECT month, least(posted_at, owner) AS branch_a, greatest(posted_at, owner) AS branch_b, count(*) AS movement_count,
           coalesce(sum(held) FILTER (posted_at < owner), 0) AS held_by_a,
           coalesce(sum(held) FILTER (posted_at > owner), 0) AS held_by_b
    FROM cash
    GROUP BY ALL
)
SELECT month, branch_a, branch_b, movement_count, CAST(held_by_a AS DECIMAL(18, 2)) AS held_by_a,
       CAST(held_by_b AS DECIMAL(18, 2)) AS held_by_b, CAST(held_by_a - held_by_b AS DECIMAL(18, 2)) AS net_owed
FROM sides
