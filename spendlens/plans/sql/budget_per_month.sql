-- The budget in force in each month of every user's active-budget span.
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
)
SELECT u_id, month_start, strftime(month_start, '%m') AS month, strftime(month_start, '%Y') AS year,
       b_amount AS budget
FROM cand WHERE rn = 1
