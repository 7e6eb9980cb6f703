WITH both_sides AS (
    SELECT identification, day, 1 AS deposits, amount AS deposited, 0 AS postings, 0 AS posted
    FROM (SELECT DISTINCT m.movement_id, h.identification, m.movement_date AS day, m.amount
          FROM movements m
          JOIN deposit_accounts a ON a.account_id = m.account_id
          JOIN products p ON p.product_id = a.product_id AND p.classification = 'AT'
          LEFT JOIN members h ON h.member_id = a.member_id
          WHERE m.movement_type = 'C')
    UNION ALL
    SELECT identification, posting_date, 0, 0, 1, coalesce(credit, 0) - coalesce(debit, 0)
    FROM (SELECT DISTINCT posting_id, identification, posting_date, debit, credit
          FROM contribution_postings WHERE account_code = 31050501)
)
SELECT CASE WHEN regexp_full_match(trim(identification, ' '), '[0-9]+(\.0+)?')
            THEN regexp_replace(regexp_extract(trim(identification, ' '), '^[0-9]+'), '^0+([0-9])', '\1') END AS identification,
       CAST(date_trunc('month', day) AS DATE) AS month,
       sum(deposits) AS deposit_count, CAST(sum(deposited) AS DECIMAL(18, 2)) AS deposited,
       sum(postings) AS posting_count, CAST(sum(posted) AS DECIMAL(18, 2)) AS posted,
       CAST(sum(posted) - sum(deposited) AS DECIMAL(18, 2)) AS difference
FROM both_sides
GROUP BY 1, 2
