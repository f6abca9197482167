-- First expense (in arrival order) whose running live total for its purchase
-- month exceeds the budget in force for that month.
WITH act AS (SELECT * FROM budget WHERE b_active),
winners AS (
  SELECT u_id, CAST(date_trunc('month', b_starting_date) AS DATE) AS from_month,
         arg_max(b_amount, (b_starting_date, b_id)) AS budget
  FROM act GROUP BY 1, 2
),
intervals AS (
  SELECT *, lead(from_month) OVER (PARTITION BY u_id ORDER BY from_month) AS to_month FROM winners
),
ex AS (
  SELECT DISTINCT ex_id, u_id, addeddatetime, dateofpurchase, price FROM expense WHERE NOT deleted
),
m AS (
  SELECT ex.*, CAST(date_trunc('month', ex.dateofpurchase) AS DATE) AS month_start, i.budget
  FROM ex JOIN intervals i ON i.u_id = ex.u_id
   AND CAST(date_trunc('month', ex.dateofpurchase) AS DATE) >= i.from_month
   AND (i.to_month IS NULL OR CAST(date_trunc('month', ex.dateofpurchase) AS DATE) < i.to_month)
),
run AS (
  SELECT *, SUM(price) OVER (PARTITION BY u_id, month_start ORDER BY addeddatetime, ex_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spend
  FROM m
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY u_id, month_start ORDER BY addeddatetime, ex_id) AS rn
  FROM run WHERE spend > budget
)
SELECT u_id, month_start, budget, ex_id AS alert_ex_id, CAST(spend AS DECIMAL(18,2)) AS spend_at_alert
FROM firsts WHERE rn = 1
