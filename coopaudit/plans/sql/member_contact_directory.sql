WITH main AS (
    SELECT member_id, upper(trim(contact_class)) AS cls, contact_id, contact_value, city_code
    FROM contacts WHERE is_main = 'Y'
),
chosen AS (
    SELECT member_id, cls, arg_min_null(contact_value, contact_id) AS contact_value, arg_min_null(city_code, contact_id) AS city_code
    FROM main WHERE cls IN ('TM', 'CE', 'DF')
    GROUP BY member_id, cls
)
SELECT m.member_id, m.identification, tm.contact_value AS mobile, ce.contact_value AS email,
       df.contact_value AS address, df.city_code AS address_city_code
FROM members m
LEFT JOIN chosen tm ON tm.member_id = m.member_id AND tm.cls = 'TM'
LEFT JOIN chosen ce ON ce.member_id = m.member_id AND ce.cls = 'CE'
LEFT JOIN chosen df ON df.member_id = m.member_id AND df.cls = 'DF'
