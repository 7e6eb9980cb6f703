WITH lists AS (
    SELECT account_id,
           list_filter(list_transform(string_split(third_party_ids, ','), lambda x: trim(x)), lambda x: x <> '') AS items
    FROM deposit_accounts
    WHERE third_party_ids IS NOT NULL
)
SELECT account_id, items[1] AS third_party_1, items[2] AS third_party_2, items[3] AS third_party_3,
       CAST(len(items) AS INTEGER) AS item_count
FROM lists
