-- What each user's export holds: everyone that users, userlogin, budget or expense names.
WITH ids AS (
  SELECT u_id FROM users UNION SELECT u_id FROM userlogin UNION SELECT u_id FROM budget UNION SELECT u_id FROM expense
),
l AS (SELECT u_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM userlogin) GROUP BY 1),
b AS (SELECT u_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM budget) GROUP BY 1),
e AS (SELECT u_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM expense) GROUP BY 1)
SELECT ids.u_id, ids.u_id IN (SELECT u_id FROM users WHERE u_id IS NOT NULL) AS has_profile,
       COALESCE(l.n, 0) AS logins, COALESCE(b.n, 0) AS budgets, COALESCE(e.n, 0) AS expenses
FROM ids LEFT JOIN l USING (u_id) LEFT JOIN b USING (u_id) LEFT JOIN e USING (u_id)
WHERE ids.u_id IS NOT NULL
