-- Budget in force next to live spending for every month of the budget span.
WITH act AS (SELECT * FROM budget WHERE b_active),
span AS (
  SELECT u_id, date_trunc('month', MIN(b_starting_date)) AS lo, date_trunc('month', MAX(b_starting_date)) AS hi
  FROM act GROUP BY u_id
),
months AS (
  SELECT u_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM span
),
cand AS (
  SELECT m.u_id, m.month_start, a.b_amount,
         row_number() OVER (PARTITION BY m.u_id, m.month_start
                            ORDER BY a.b_starting_date DESC, a.b_id DESC) AS rn
  FROM months m JOIN act a ON a.u_id = m.u_id AND a.b_starting_date < m.month_start + INTERVAL 1 MONTH
),
ex AS (SELECT DISTINCT ex_id, u_id, price, dateofpurchase FROM expense WHERE NOT deleted),
spend AS (
  SELECT u_id, CAST(date_trunc('month', dateofpurchase) AS DATE) AS month_start, SUM(price) AS s
  FROM ex GROUP BY 1, 2
)
SELECT c.u_id, c.month_start, c.b_amount AS budget, CAST(COALESCE(s.s, 0) AS DECIMAL(18,2)) AS spend,
       CAST(c.b_amount - COALESCE(s.s, 0) AS DECIMAL(18,2)) AS "left",
       COALESCE(s.s, 0) > c.b_amount AS over
FROM cand c LEFT JOIN spend s ON s.u_id = c.u_id AND s.month_start = c.month_start
WHERE c.rn = 1
