-- User-months with two or more active budget versions, and the winning version.
SELECT u_id, CAST(date_trunc('month', b_starting_date) AS DATE) AS month_start, COUNT(*) AS n,
       arg_max(b_id, (b_starting_date, b_id)) AS winner_b_id
FROM budget WHERE b_active
GROUP BY 1, 2 HAVING COUNT(*) >= 2
