-- First and last month with an active budget, per user.
SELECT u_id, CAST(date_trunc('month', MIN(b_starting_date)) AS DATE) AS first_month,
       CAST(date_trunc('month', MAX(b_starting_date)) AS DATE) AS last_month
FROM budget WHERE b_active GROUP BY u_id
