WITH ranked AS (
    SELECT member_id, upper(trim(contact_class)) AS cls, upper(trim(address_type)) AS kind, contact_value, city_code,
           row_number() OVER (PARTITION BY member_id, upper(trim(contact_class)), upper(trim(address_type))
                              ORDER BY CASE WHEN is_main = 'Y' THEN 0 ELSE 1 END, contact_id) AS rn
    FROM contacts
),
best AS (SELECT * FROM ranked WHERE rn = 1)
SELECT m.member_id, m.id_type, m.identification,
       CASE WHEN m.legal_type = '01' THEN m.gender WHEN m.legal_type = '02' THEN '' END AS gender,
       m.birth_date, CAST(2024 - year(m.birth_date) AS INTEGER) AS age,
       tf.contact_value AS home_phone, home.city_code AS home_city_code, biz.city_code AS business_city_code,
       m.industry_code
FROM members m
LEFT JOIN best tf ON tf.member_id = m.member_id AND tf.cls = 'TF' AND tf.kind = 'RESIDENCIA'
LEFT JOIN best home ON home.member_id = m.member_id AND home.cls = 'DF' AND home.kind = 'RESIDENCIA'
LEFT JOIN best biz ON biz.member_id = m.member_id AND biz.cls = 'DF' AND biz.kind = 'COMERCIAL'
