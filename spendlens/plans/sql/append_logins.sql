-- The login table after registering the signup batch: existing rows, then one login per new user.
WITH taken AS (
  SELECT u_primaryemail AS email FROM users UNION SELECT u_email FROM userlogin WHERE u_email IS NOT NULL
),
rep AS (SELECT u_primaryemail AS email FROM signups WHERE u_primaryemail IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1),
ok AS (
  SELECT s.* FROM signups s
  WHERE s.u_role IS NOT NULL AND s.u_primaryemail IS NOT NULL AND s.u_firstname IS NOT NULL
    AND s.u_lastname IS NOT NULL
    AND (s.col_id IS NULL OR s.col_id IN (SELECT col_id FROM colors))
    AND s.u_primaryemail NOT IN (SELECT email FROM taken)
    AND s.u_primaryemail NOT IN (SELECT email FROM rep)
)
SELECT u_id, u_email FROM userlogin
UNION ALL
SELECT (SELECT MAX(u_id) FROM users) + row_number() OVER (ORDER BY seq), u_primaryemail FROM ok
