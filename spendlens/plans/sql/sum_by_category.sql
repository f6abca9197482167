-- Spending per user and category name over the history selection; unknown categories dropped.
WITH ex AS (SELECT DISTINCT * FROM expense)
SELECT ex.u_id, c.cat_name, CAST(SUM(ex.price) AS DECIMAL(18,2)) AS total
FROM ex JOIN category c ON c.cat_id = ex.cat_id
WHERE NOT ex.deleted
GROUP BY 1, 2
