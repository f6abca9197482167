-- Groups of accounts connected through shared emails.
WITH RECURSIVE e AS (
  SELECT u_id, u_primaryemail AS email FROM users
  UNION SELECT u_id, u_email FROM userlogin WHERE u_id IN (SELECT u_id FROM users)
),
l AS (SELECT DISTINCT a.u_id AS a, b.u_id AS b FROM e a JOIN e b USING (email)),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
g AS (SELECT a AS u_id, MIN(b) AS group_id, COUNT(*) AS accounts FROM r GROUP BY 1)
SELECT * FROM g WHERE accounts > 1
