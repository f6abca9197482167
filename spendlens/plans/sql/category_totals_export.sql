-- Category totals of the history selection as text fields.
WITH ex AS (SELECT DISTINCT * FROM expense)
SELECT CAST(ex.u_id AS VARCHAR) AS user_id, c.cat_name AS category_name,
       CAST(CAST(SUM(ex.price) AS DECIMAL(18,2)) AS VARCHAR) AS price
FROM ex JOIN category c ON c.cat_id = ex.cat_id
WHERE NOT ex.deleted
GROUP BY ex.u_id, c.cat_name
