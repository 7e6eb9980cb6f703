WITH raw AS (
    SELECT 'members' AS source, identification FROM members
    UNION ALL SELECT 'ledger_lines', identification FROM ledger_lines
    UNION ALL SELECT 'cards', identification FROM cards
),
counted AS (
    SELECT source, identification AS raw_identification, count(*) AS row_count FROM raw GROUP BY ALL
),
normalized AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(raw_identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(raw_identification), '^[0-9]+'), '0'), ''), '0') END AS identification
    FROM counted
)
SELECT source, raw_identification, identification,
       CASE WHEN identification IS NULL THEN 'invalid'
            WHEN raw_identification = identification THEN 'clean'
            ELSE 'normalized' END AS outcome,
       row_count
FROM normalized
