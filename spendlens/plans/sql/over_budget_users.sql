-- Users whose live spending in as_of's month exceeds their current budget.
WITH cur AS (
  SELECT u_id, b_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY b_starting_date DESC, b_id DESC) AS rn
    FROM budget WHERE b_active) WHERE rn = 1
),
ex AS (SELECT DISTINCT ex_id, u_id, price, dateofpurchase FROM expense WHERE NOT deleted),
s AS (
  SELECT u_id, SUM(price) AS t FROM ex
  WHERE dateofpurchase >= date_trunc('month', TIMESTAMP '${as_of}')
    AND dateofpurchase < date_trunc('month', TIMESTAMP '${as_of}') + INTERVAL 1 MONTH
  GROUP BY u_id
)
SELECT u.u_id, cur.b_amount AS budget, CAST(s.t AS DECIMAL(18,2)) AS month_spend,
       CAST(s.t - cur.b_amount AS DECIMAL(18,2)) AS overrun
FROM users u JOIN cur ON cur.u_id = u.u_id JOIN s ON s.u_id = u.u_id
WHERE s.t > cur.b_amount
