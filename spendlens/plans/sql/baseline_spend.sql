-- Live spending from start to the end of start's month, for every user.
WITH ex AS (SELECT DISTINCT * FROM expense),
s AS (
  SELECT u_id, SUM(price) AS base FROM ex
  WHERE NOT deleted
    AND dateofpurchase >= TIMESTAMP '${start}'
    AND dateofpurchase < date_trunc('month', TIMESTAMP '${start}') + INTERVAL 1 MONTH
  GROUP BY u_id
)
SELECT u.u_id, CAST(COALESCE(s.base, 0) AS DECIMAL(18,2)) AS base
FROM users u LEFT JOIN s ON s.u_id = u.u_id
