WITH deposits AS (
    SELECT account_id, member_id, string_split(third_party_ids, ',') AS items
    FROM deposit_accounts
    WHERE product_id BETWEEN 46 AND 49
      AND start_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
      AND third_party_ids IS NOT NULL
),
items AS (
    SELECT account_id, member_id, trim(unnest(items)) AS third_party_id, generate_subscripts(items, 1) AS position
    FROM deposits
),
holders AS (
    SELECT DISTINCT
        CASE WHEN regexp_full_match(trim(m.identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(m.identification), '^[0-9]+'), '0'), ''), '0') END AS holder_id
    FROM members m
    WHERE m.member_id IN (
        SELECT a.member_id FROM deposit_accounts a JOIN products p ON p.product_id = a.product_id
        WHERE p.product_name = 'APORTES ORDINARIOS' AND a.status = 'Activo'
    )
)
SELECT i.account_id, m.identification, CAST(i.position AS INTEGER) AS position, i.third_party_id,
       EXISTS (
           SELECT 1 FROM holders h
           WHERE h.holder_id = CASE WHEN regexp_full_match(trim(i.third_party_id), '[0-9]+(\.0+)?')
                 THEN coalesce(nullif(ltrim(regexp_extract(trim(i.third_party_id), '^[0-9]+'), '0'), ''), '0') END
       ) AS is_member
FROM items i LEFT JOIN members m ON m.member_id = i.member_id
WHERE i.third_party_id <> ''
