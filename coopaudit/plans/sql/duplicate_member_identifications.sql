WITH normalized AS (
    SELECT member_id, identification,
        CASE WHEN regexp_full_match(trim(identification), '[0-9]+(\.0+)?')
             THEN coalesce(nullif(ltrim(regexp_extract(trim(identification), '^[0-9]+'), '0'), ''), '0') END AS norm_id
    FROM members
)
SELECT norm_id AS identification, count(DISTINCT member_id) AS member_count,
       list_sort(list(DISTINCT member_id)) AS member_ids, list_sort(list(DISTINCT identification)) AS raw_values
FROM normalized
WHERE norm_id IS NOT NULL
GROUP BY norm_id
HAVING count(DISTINCT member_id) >= 2
