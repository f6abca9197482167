-- The history listing: distinct live expenses.
WITH ex AS (SELECT DISTINCT * FROM expense)
SELECT ex.u_id, ex.dateofpurchase, ex.ex_id, ex.ex_name, ex.cat_id, c.cat_name, ex.price,
       ex.description, ex.deleted
FROM ex LEFT JOIN category c ON c.cat_id = ex.cat_id
WHERE NOT ex.deleted
