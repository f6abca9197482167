-- Monthly live spending for every user and every month of the range, 0 for gaps.
WITH ex AS (SELECT DISTINCT * FROM expense),
monthly AS (
  SELECT u_id, CAST(date_trunc('month', dateofpurchase) AS DATE) AS month_start, SUM(price) AS s
  FROM ex
  WHERE NOT deleted
    AND dateofpurchase >= TIMESTAMP '${start}'
    AND dateofpurchase < date_trunc('month', TIMESTAMP '${end}') + INTERVAL 1 MONTH
  GROUP BY 1, 2
),
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series(date_trunc('month', TIMESTAMP '${start}'),
                       date_trunc('month', TIMESTAMP '${end}'), INTERVAL 1 MONTH) AS t(m)
)
SELECT u.u_id, m.month_start, CAST(COALESCE(mo.s, 0) AS DECIMAL(18,2)) AS total
FROM users u CROSS JOIN months m
LEFT JOIN monthly mo ON mo.u_id = u.u_id AND mo.month_start = m.month_start
