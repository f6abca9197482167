-- The month comparison for every root category: spending filed under the root
-- or directly under one of its children.
WITH ex AS (SELECT DISTINCT * FROM expense),
sel AS (
  SELECT ex.u_id, ex.cat_id, ex.dateofpurchase, ex.price, c.cat_superior_cat_id AS parent
  FROM ex LEFT JOIN category c ON c.cat_id = ex.cat_id
  WHERE NOT ex.deleted
    AND ex.dateofpurchase >= TIMESTAMP '${start}'
    AND ex.dateofpurchase < date_trunc('month', TIMESTAMP '${end}') + INTERVAL 1 MONTH
),
roots AS (SELECT cat_id AS root_id FROM category WHERE cat_superior_cat_id IS NULL),
monthly AS (
  SELECT s.u_id, r.root_id, CAST(date_trunc('month', s.dateofpurchase) AS DATE) AS month_start,
         SUM(s.price) AS s
  FROM sel s JOIN roots r ON s.cat_id = r.root_id OR s.parent = r.root_id
  GROUP BY 1, 2, 3
),
months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series(date_trunc('month', TIMESTAMP '${start}'),
                       date_trunc('month', TIMESTAMP '${end}'), INTERVAL 1 MONTH) AS t(m)
),
filled AS (
  SELECT u.u_id, r.root_id, m.month_start, COALESCE(mo.s, 0) AS total
  FROM users u CROSS JOIN roots r CROSS JOIN months m
  LEFT JOIN monthly mo ON mo.u_id = u.u_id AND mo.root_id = r.root_id AND mo.month_start = m.month_start
),
based AS (
  SELECT *, FIRST_VALUE(total) OVER (PARTITION BY u_id, root_id ORDER BY month_start) AS base
  FROM filled
)
SELECT u_id, root_id, month_start, CAST(total AS DECIMAL(18,2)) AS sum,
       CASE WHEN base = 0 THEN 0.0
            ELSE CAST((CAST(total * 100 AS HUGEINT) - CAST(base * 100 AS HUGEINT)) * 10000
                      // CAST(base * 100 AS HUGEINT) AS DOUBLE) / 100 END AS difference
FROM based
