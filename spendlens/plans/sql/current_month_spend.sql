-- Each user's live spending in the whole calendar month of as_of (half-open).
WITH ex AS (SELECT DISTINCT ex_id, u_id, price, dateofpurchase FROM expense WHERE NOT deleted),
s AS (
  SELECT u_id, SUM(price) AS t FROM ex
  WHERE dateofpurchase >= date_trunc('month', TIMESTAMP '${as_of}')
    AND dateofpurchase < date_trunc('month', TIMESTAMP '${as_of}') + INTERVAL 1 MONTH
  GROUP BY u_id
)
SELECT u.u_id, CAST(COALESCE(s.t, 0) AS DECIMAL(18,2)) AS month_spend
FROM users u LEFT JOIN s ON s.u_id = u.u_id
