-- Distinct live expenses with category name and parent.
WITH ex AS (SELECT DISTINCT * FROM expense)
SELECT ex.ex_id, ex.ex_name, ex.cat_id, ex.u_id, ex.addeddatetime, ex.lastmodificationdate,
       ex.dateofpurchase, ex.description, ex.price, ex.deleted, c.cat_name, c.cat_superior_cat_id
FROM ex LEFT JOIN category c ON c.cat_id = ex.cat_id
WHERE NOT ex.deleted
