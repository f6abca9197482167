-- Live spending per user in as_of's calendar month, for users with any.
WITH ex AS (SELECT DISTINCT ex_id, u_id, price, dateofpurchase FROM expense WHERE NOT deleted)
SELECT u_id, CAST(SUM(price) AS DECIMAL(18,2)) AS month_spend FROM ex
WHERE dateofpurchase >= date_trunc('month', TIMESTAMP '${as_of}')
  AND dateofpurchase < date_trunc('month', TIMESTAMP '${as_of}') + INTERVAL 1 MONTH
GROUP BY u_id
