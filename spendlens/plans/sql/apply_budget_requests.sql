-- Budgets after versioning requests by calendar month: touched versions are
-- deactivated and each request adds a version; only the last request per key stays active.
WITH applied AS (
  SELECT r.*, date_trunc('month', changed_at) AS k FROM budget_requests r WHERE r.u_id IN (SELECT u_id FROM users)
),
last AS (SELECT u_id, k, MAX(seq) AS last_seq FROM applied GROUP BY 1, 2),
old AS (
  SELECT b.b_id, b.b_amount, b.b_starting_date, b.u_id,
         CASE WHEN l.u_id IS NOT NULL THEN false ELSE b.b_active END AS b_active, b.addeddate
  FROM budget b LEFT JOIN last l ON l.u_id = b.u_id AND l.k = date_trunc('month', b_starting_date)
),
new AS (
  SELECT (SELECT MAX(b_id) FROM budget) + row_number() OVER (ORDER BY a.seq) AS b_id,
         a.b_amount, date_trunc('month', a.changed_at) AS b_starting_date, a.u_id,
         a.seq = l.last_seq AS b_active, a.changed_at AS addeddate
  FROM applied a JOIN last l ON l.u_id = a.u_id AND l.k = a.k
)
SELECT * FROM old UNION ALL SELECT * FROM new
