-- Each distinct expense paired with its own category and every child of it.
WITH ex AS (SELECT DISTINCT ex_id, u_id, price, cat_id FROM expense)
SELECT ex.ex_id, ex.u_id, ex.price, c.cat_id AS match_cat_id, c.cat_superior_cat_id AS match_parent_id
FROM ex LEFT JOIN category c ON ex.cat_id = c.cat_id OR ex.cat_id = c.cat_superior_cat_id
