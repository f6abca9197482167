-- Each user's active budget with the latest start (ties to the highest id).
SELECT u_id, b_id, b_amount, b_starting_date FROM (
  SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY b_starting_date DESC, b_id DESC) AS rn
  FROM budget WHERE b_active
) WHERE rn = 1
