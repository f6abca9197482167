-- Monthly live spending per user over [start, 1st of the month after end),
-- gap-filled over every month of the range, with the exact truncated percent
-- change from the first month (computed in integer cents).
WITH ex AS (SELECT DISTINCT * FROM expense),
sel AS (
  SELECT * FROM ex
  WHERE NOT deleted
    AND dateofpurchase >= TIMESTAMP '${start}'
    AND dateofpurchase < date_trunc('month', TIMESTAMP '${end}') + INTERVAL 1 MONTH
),
monthly AS (
  SELECT u_id, CAST(date_trunc('month', dateofpurchase) AS DATE) AS month_start, SUM(price) AS s
  FROM sel GROUP BY 1, 2
),
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series(date_trunc('month', TIMESTAMP '${start}'),
                       date_trunc('month', TIMESTAMP '${end}'), INTERVAL 1 MONTH) AS t(m)
),
filled AS (
  SELECT u.u_id, m.month_start, COALESCE(mo.s, 0) AS total
  FROM users u CROSS JOIN months m
  LEFT JOIN monthly mo ON mo.u_id = u.u_id AND mo.month_start = m.month_start
),
based AS (
  SELECT *, FIRST_VALUE(total) OVER (PARTITION BY u_id ORDER BY month_start) AS base FROM filled
)
SELECT u_id, month_start, strftime(month_start, '%m') AS month, strftime(month_start, '%Y') AS year,
       CAST(total AS DECIMAL(18,2)) AS sum,
       CASE WHEN base = 0 THEN 0.0
            ELSE CAST((CAST(total * 100 AS HUGEINT) - CAST(base * 100 AS HUGEINT)) * 10000
                      // CAST(base * 100 AS HUGEINT) AS DOUBLE) / 100 END AS difference
FROM based
