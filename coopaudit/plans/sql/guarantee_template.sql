WITH ranked AS (
    SELECT member_id, upper(trim(contact_class)) AS cls, upper(trim(address_type)) AS kind, city_code,
           row_number() OVER (PARTITION BY member_id, upper(trim(contact_class)), upper(trim(address_type))
                              ORDER BY CASE WHEN is_main = 'Y' THEN 0 ELSE 1 END, contact_id) AS rn
    FROM contacts
),
home AS (SELECT member_id, city_code FROM ranked WHERE rn = 1 AND cls = 'DF' AND kind = 'RESIDENCIA'),
mobiles AS (
    SELECT member_id, arg_min_null(contact_value, contact_id) AS mobile
    FROM contacts WHERE is_main = 'Y' AND upper(trim(contact_class)) = 'TM'
    GROUP BY member_id
),
profiles AS (
    SELECT m.member_id, m.identification, m.full_name, m.id_type, m.industry_code,
           CASE WHEN m.legal_type = '01' THEN m.gender WHEN m.legal_type = '02' THEN '' END AS gender,
           CAST(2024 - year(m.birth_date) AS INTEGER) AS age, h.city_code AS home_city_code
    FROM members m LEFT JOIN home h ON h.member_id = m.member_id
)
SELECT l.loan_number, p.identification, p.full_name,
       CASE WHEN p.id_type = 'CEDULA DE CIUDADANIA' THEN '1' ELSE p.id_type END AS id_type_code,
       CASE WHEN p.gender = 'Masculino' THEN 1 WHEN p.gender = 'Femenino' THEN 2 ELSE 3 END AS gender_code,
       p.age,
       CASE WHEN p.age IS NULL THEN 99 WHEN p.age < 20 THEN 1 WHEN p.age < 30 THEN 2 WHEN p.age < 40 THEN 3
            WHEN p.age < 50 THEN 4 WHEN p.age < 60 THEN 5 ELSE 6 END AS age_band,
       mo.mobile AS phone, substr(p.home_city_code, 1, 2) AS department, substr(p.home_city_code, 4) AS city,
       p.industry_code, b.branch_name, l.principal, l.disbursement_date, l.term_months, l.monthly_rate
FROM loans l
LEFT JOIN profiles p ON p.member_id = l.member_id
LEFT JOIN mobiles mo ON mo.member_id = l.member_id
LEFT JOIN branches b ON b.branch_id = l.branch_id
WHERE l.disbursement_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
