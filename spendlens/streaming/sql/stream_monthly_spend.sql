-- Live spending per user and purchase month over the whole table.
WITH ex AS (SELECT DISTINCT ex_id, u_id, price, dateofpurchase FROM expense WHERE NOT deleted)
SELECT u_id, CAST(date_trunc('month', dateofpurchase) AS DATE) AS month_start,
       CAST(SUM(price) AS DECIMAL(18,2)) AS total
FROM ex GROUP BY 1, 2
