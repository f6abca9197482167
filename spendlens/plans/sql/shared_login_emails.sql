-- Login emails held by two or more distinct users.
SELECT u_email, COUNT(DISTINCT u_id) AS n_users FROM userlogin
WHERE u_id IS NOT NULL GROUP BY u_email HAVING COUNT(DISTINCT u_id) >= 2
