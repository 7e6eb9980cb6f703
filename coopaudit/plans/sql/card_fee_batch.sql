WITH plans AS (
    SELECT m.identification, a.periodic_instalment, a.current_balance,
           CASE WHEN a.periodic_instalment <> 0 THEN CAST(a.current_balance AS DOUBLE) / CAST(a.periodic_instalment AS DOUBLE) END AS paid,
           round_even(date_diff('day', a.start_date, DATE '2024-12-31') / 365.2425 * 12, 0) AS due
    FROM deposit_accounts a
    JOIN products p ON p.product_id = a.product_id
    LEFT JOIN members m ON m.member_id = a.member_id
    WHERE p.product_name = 'PLAN APORTES MENSUAL' AND lower(a.status) = 'activo' AND a.start_date < DATE '2024-12-31'
),
up_to_date AS (
    SELECT CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
                THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS plan_holder_id
    FROM plans
    WHERE coalesce(paid >= due, false) OR coalesce(periodic_instalment = 0 AND current_balance > 0, false)
),
records AS (
    SELECT c.savings_account, c.card_number,
           CASE WHEN regexp_full_match(trim(c.identification), '[0-9]+(\.0+)?')
                THEN coalesce(nullif(ltrim(regexp_extract(trim(c.identification), '^[0-9]+'), '0'), ''), '0') END AS holder_id
    FROM card_fees f JOIN cards c ON c.card_number = f.card_number
    WHERE f.fee_month = DATE '2024-12-01' AND f.status IS DISTINCT FROM 'No Procesado'
),
batch AS (
    SELECT r.* FROM records r JOIN up_to_date u ON u.plan_holder_id = r.holder_id
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY length(holder_id), holder_id, savings_account, card_number) AS seq FROM batch
)
SELECT seq, 1 AS branch, seq AS header_seq, '0972' AS header_trx, CAST(NULL AS VARCHAR) AS header_product,
       1 AS header_id_type, holder_id AS header_id, '0700' AS detail_trx, '0' || savings_account AS detail_product,
       1 AS detail_id_type, holder_id AS detail_id, CAST(NULL AS VARCHAR) AS operation_type, 3500 AS amount,
       DATE '2024-12-31' AS process_date
FROM numbered
