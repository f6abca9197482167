-- Home-page summary per user: name, current budget or 0, this month's spending and theme.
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
SELECT u.u_id, u.u_name, CAST(COALESCE(cur.b_amount, 0) AS DECIMAL(18,2)) AS budget,
       CAST(COALESCE(s.t, 0) AS DECIMAL(18,2)) AS month_spend,
       COALESCE(c.col_id, 0) AS col_id, COALESCE(c.col_name, 'default') AS col_name,
       COALESCE(c.col_filename, 'orange.css') AS col_filename
FROM users u LEFT JOIN cur ON cur.u_id = u.u_id LEFT JOIN s ON s.u_id = u.u_id
LEFT JOIN colors c ON c.col_id = u.col_id
