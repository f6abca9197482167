-- Live expenses under each named period of the history page that contains them.
WITH ex AS (SELECT DISTINCT ex_id, u_id, price, dateofpurchase FROM expense WHERE NOT deleted),
d AS (SELECT CAST(TIMESTAMP '${as_of}' AS DATE) AS d),
periods AS (
  SELECT 'today' AS period, d AS lo, d + INTERVAL 1 DAY AS hi FROM d
  UNION ALL SELECT 'last_7_days', d - INTERVAL 6 DAY, d + INTERVAL 1 DAY FROM d
  UNION ALL SELECT 'last_30_days', d - INTERVAL 29 DAY, d + INTERVAL 1 DAY FROM d
  UNION ALL SELECT 'this_month', date_trunc('month', d), date_trunc('month', d) + INTERVAL 1 MONTH FROM d
  UNION ALL SELECT 'last_month', date_trunc('month', d) - INTERVAL 1 MONTH, date_trunc('month', d) FROM d
)
SELECT p.period, ex.ex_id, ex.u_id, ex.price
FROM ex JOIN periods p ON ex.dateofpurchase >= p.lo AND ex.dateofpurchase < p.hi
