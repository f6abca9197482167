-- Roots that have children, each with its direct children ordered by id.
SELECT r.cat_id AS root_id, r.cat_name AS root_name,
       list({'cat_id': k.cat_id, 'cat_name': k.cat_name} ORDER BY k.cat_id) AS children
FROM category r JOIN category k ON k.cat_superior_cat_id = r.cat_id
WHERE r.cat_superior_cat_id IS NULL
GROUP BY 1, 2
