-- Distinct expenses (deleted included) of a category or its direct children.
WITH ex AS (SELECT DISTINCT ex_id, u_id, cat_id FROM expense)
SELECT ex.ex_id, ex.u_id, ex.cat_id
FROM ex LEFT JOIN category c ON c.cat_id = ex.cat_id
WHERE ex.cat_id = ${history_category_id} OR c.cat_superior_cat_id = ${history_category_id}
