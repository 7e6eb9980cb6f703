WITH RECURSIVE links AS (
    SELECT
        CASE WHEN regexp_full_match(trim(m.identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(m.identification), '^[0-9]+'), '0'), ''), '0') END AS a,
        CASE WHEN regexp_full_match(trim(item), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(item), '^[0-9]+'), '0'), ''), '0') END AS b
    FROM (
        SELECT member_id, unnest(string_split(third_party_ids, ',')) AS item
        FROM deposit_accounts WHERE third_party_ids IS NOT NULL
    ) x
    JOIN members m ON m.member_id = x.member_id
    WHERE trim(item) <> ''
),
edges AS (
    SELECT a, b FROM links WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
    UNION SELECT b, a FROM links WHERE a IS NOT NULL AND b IS NOT NULL AND a <> b
),
reach(node, other) AS (
    SELECT a, a FROM edges
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON e.a = r.other
),
groups AS (
    SELECT node, arg_min(other, (length(other), other)) AS group_id, count(DISTINCT other) AS group_size
    FROM reach GROUP BY node
)
SELECT node AS identification, group_id, group_size FROM groups WHERE group_size >= 2
