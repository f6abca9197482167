-- Live spending per user, month and parent-level category (children folded into parents).
WITH ex AS (SELECT DISTINCT * FROM expense)
SELECT ex.u_id, COALESCE(c.cat_superior_cat_id, c.cat_id) AS group_id,
       CAST(date_trunc('month', ex.dateofpurchase) AS DATE) AS month_start,
       CAST(SUM(ex.price) AS DECIMAL(18,2)) AS total, COUNT(*) AS n
FROM ex JOIN category c ON c.cat_id = ex.cat_id
WHERE NOT ex.deleted
GROUP BY 1, 2, 3
