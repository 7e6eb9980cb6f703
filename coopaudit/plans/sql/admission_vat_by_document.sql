WITH ledger AS (
    SELECT DISTINCT line_id, account_code, document_number, credit,
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS norm_id
    FROM ledger_lines
),
vat AS (
    SELECT norm_id, document_number, count(*) AS vat_lines, sum(credit) AS vat_total
    FROM ledger WHERE account_code = 2440100101 AND norm_id IS NOT NULL
    GROUP BY norm_id, document_number
)
SELECT f.line_id, f.norm_id AS identification, f.document_number, f.credit AS fee_credit,
       coalesce(v.vat_lines, 0) AS vat_lines, CAST(v.vat_total AS DECIMAL(18,2)) AS vat_total,
       coalesce(v.vat_total >= 0.19 * f.credit - 20 AND v.vat_total < 0.19 * f.credit + 20, false) AS vat_ok
FROM ledger f
LEFT JOIN vat v ON v.norm_id = f.norm_id AND v.document_number = f.document_number
WHERE f.account_code = 42300501
