-- Every month from start's month through end's month, for every user.
WITH months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series(date_trunc('month', TIMESTAMP '${start}'),
                       date_trunc('month', TIMESTAMP '${end}'), INTERVAL 1 MONTH) AS t(m)
)
SELECT u.u_id, m.month_start, strftime(m.month_start, '%m') AS month,
       strftime(m.month_start, '%Y') AS year, CAST(month(m.month_start) AS INTEGER) AS month_value,
       CAST(year(m.month_start) AS INTEGER) AS year_value
FROM users u CROSS JOIN months m
