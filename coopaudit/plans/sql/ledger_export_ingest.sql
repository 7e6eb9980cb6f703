WITH normalized AS (
    SELECT DISTINCT line_id, identification AS raw_identification,
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS identification,
        account_code, document_number, posting_date, debit, credit, description
    FROM ledger_lines
)
SELECT * FROM normalized WHERE identification IS NOT NULL
