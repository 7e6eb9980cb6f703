WITH counts AS (
    SELECT account_id, count(DISTINCT movement_id) AS movement_count FROM movements GROUP BY account_id
),
total AS (SELECT count(DISTINCT movement_id) AS n FROM movements)
SELECT CAST(row_number() OVER (ORDER BY movement_count DESC, account_id) AS INTEGER) AS position, account_id,
       movement_count, CAST(movement_count AS DOUBLE) / (SELECT n FROM total) AS share
FROM counts
ORDER BY movement_count DESC, account_id
LIMIT 20
