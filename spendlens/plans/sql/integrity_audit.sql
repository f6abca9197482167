-- Number of offending rows per integrity check, 0 for checks that found none.
WITH d AS (
  SELECT 'users.u_id' AS "check", CAST(u_id AS VARCHAR) AS key_value, COUNT(*) AS n FROM users WHERE u_id IS NOT NULL GROUP BY u_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'budget.b_id', CAST(b_id AS VARCHAR), COUNT(*) FROM budget WHERE b_id IS NOT NULL GROUP BY b_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'category.cat_id', CAST(cat_id AS VARCHAR), COUNT(*) FROM category WHERE cat_id IS NOT NULL GROUP BY cat_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'colors.col_id', CAST(col_id AS VARCHAR), COUNT(*) FROM colors WHERE col_id IS NOT NULL GROUP BY col_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'colors.col_name', col_name, COUNT(*) FROM colors WHERE col_name IS NOT NULL GROUP BY col_name HAVING COUNT(*) > 1
  UNION ALL SELECT 'colors.col_filename', col_filename, COUNT(*) FROM colors WHERE col_filename IS NOT NULL GROUP BY col_filename HAVING COUNT(*) > 1
  UNION ALL SELECT 'expense.ex_id', CAST(ex_id AS VARCHAR), COUNT(*) FROM expense WHERE ex_id IS NOT NULL GROUP BY ex_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'userlogin.u_id,u_email', CAST(u_id AS VARCHAR) || '|' || u_email, COUNT(*) FROM userlogin WHERE u_id IS NOT NULL AND u_email IS NOT NULL GROUP BY u_id, u_email HAVING COUNT(*) > 1
  UNION ALL SELECT 'budget.b_id,u_id', CAST(b_id AS VARCHAR) || '|' || CAST(u_id AS VARCHAR), COUNT(*) FROM budget WHERE b_id IS NOT NULL AND u_id IS NOT NULL GROUP BY b_id, u_id HAVING COUNT(*) > 1
),
o AS (
  SELECT DISTINCT 'userlogin.u_id' AS "check", u_email AS row_key, u_id AS missing_value FROM userlogin
  WHERE u_id IS NOT NULL AND u_id NOT IN (SELECT u_id FROM users WHERE u_id IS NOT NULL)
  UNION
  SELECT DISTINCT 'budget.u_id', CAST(b_id AS VARCHAR), u_id FROM budget
  WHERE u_id IS NOT NULL AND u_id NOT IN (SELECT u_id FROM users WHERE u_id IS NOT NULL)
  UNION
  SELECT DISTINCT 'expense.u_id', CAST(ex_id AS VARCHAR), u_id FROM expense
  WHERE u_id IS NOT NULL AND u_id NOT IN (SELECT u_id FROM users WHERE u_id IS NOT NULL)
  UNION
  SELECT DISTINCT 'users.col_id', CAST(u_id AS VARCHAR), col_id FROM users
  WHERE col_id IS NOT NULL AND col_id NOT IN (SELECT col_id FROM colors WHERE col_id IS NOT NULL)
  UNION
  SELECT DISTINCT 'category.cat_superior_cat_id', CAST(cat_id AS VARCHAR), cat_superior_cat_id FROM category
  WHERE cat_superior_cat_id IS NOT NULL
    AND cat_superior_cat_id NOT IN (SELECT cat_id FROM category WHERE cat_id IS NOT NULL)
),
m AS (
  SELECT 'users' AS table_name, COALESCE(CAST(u_id AS VARCHAR), '') AS row_key, 'u_role' AS column_name FROM users WHERE u_role IS NULL
  UNION
  SELECT 'users' AS table_name, COALESCE(CAST(u_id AS VARCHAR), '') AS row_key, 'u_primaryemail' AS column_name FROM users WHERE u_primaryemail IS NULL
  UNION
  SELECT 'users' AS table_name, COALESCE(CAST(u_id AS VARCHAR), '') AS row_key, 'u_firstname' AS column_name FROM users WHERE u_firstname IS NULL
  UNION
  SELECT 'users' AS table_name, COALESCE(CAST(u_id AS VARCHAR), '') AS row_key, 'u_lastname' AS column_name FROM users WHERE u_lastname IS NULL
  UNION
  SELECT 'userlogin' AS table_name, COALESCE(CAST(u_email AS VARCHAR), '') AS row_key, 'u_email' AS column_name FROM userlogin WHERE u_email IS NULL
  UNION
  SELECT 'colors' AS table_name, COALESCE(CAST(col_id AS VARCHAR), '') AS row_key, 'col_id' AS column_name FROM colors WHERE col_id IS NULL
  UNION
  SELECT 'colors' AS table_name, COALESCE(CAST(col_id AS VARCHAR), '') AS row_key, 'col_name' AS column_name FROM colors WHERE col_name IS NULL
  UNION
  SELECT 'colors' AS table_name, COALESCE(CAST(col_id AS VARCHAR), '') AS row_key, 'col_filename' AS column_name FROM colors WHERE col_filename IS NULL
  UNION
  SELECT 'budget' AS table_name, COALESCE(CAST(b_id AS VARCHAR), '') AS row_key, 'b_id' AS column_name FROM budget WHERE b_id IS NULL
  UNION
  SELECT 'budget' AS table_name, COALESCE(CAST(b_id AS VARCHAR), '') AS row_key, 'b_amount' AS column_name FROM budget WHERE b_amount IS NULL
  UNION
  SELECT 'budget' AS table_name, COALESCE(CAST(b_id AS VARCHAR), '') AS row_key, 'b_starting_date' AS column_name FROM budget WHERE b_starting_date IS NULL
  UNION
  SELECT 'budget' AS table_name, COALESCE(CAST(b_id AS VARCHAR), '') AS row_key, 'u_id' AS column_name FROM budget WHERE u_id IS NULL
  UNION
  SELECT 'budget' AS table_name, COALESCE(CAST(b_id AS VARCHAR), '') AS row_key, 'b_active' AS column_name FROM budget WHERE b_active IS NULL
  UNION
  SELECT 'budget' AS table_name, COALESCE(CAST(b_id AS VARCHAR), '') AS row_key, 'addeddate' AS column_name FROM budget WHERE addeddate IS NULL
  UNION
  SELECT 'category' AS table_name, COALESCE(CAST(cat_id AS VARCHAR), '') AS row_key, 'cat_id' AS column_name FROM category WHERE cat_id IS NULL
  UNION
  SELECT 'category' AS table_name, COALESCE(CAST(cat_id AS VARCHAR), '') AS row_key, 'cat_name' AS column_name FROM category WHERE cat_name IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'ex_id' AS column_name FROM expense WHERE ex_id IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'ex_name' AS column_name FROM expense WHERE ex_name IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'cat_id' AS column_name FROM expense WHERE cat_id IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'u_id' AS column_name FROM expense WHERE u_id IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'addeddatetime' AS column_name FROM expense WHERE addeddatetime IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'lastmodificationdate' AS column_name FROM expense WHERE lastmodificationdate IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'dateofpurchase' AS column_name FROM expense WHERE dateofpurchase IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'price' AS column_name FROM expense WHERE price IS NULL
  UNION
  SELECT 'expense' AS table_name, COALESCE(CAST(ex_id AS VARCHAR), '') AS row_key, 'deleted' AS column_name FROM expense WHERE deleted IS NULL
  UNION
  SELECT 'signups' AS table_name, COALESCE(CAST(seq AS VARCHAR), '') AS row_key, 'u_role' AS column_name FROM signups WHERE u_role IS NULL
  UNION
  SELECT 'signups' AS table_name, COALESCE(CAST(seq AS VARCHAR), '') AS row_key, 'u_primaryemail' AS column_name FROM signups WHERE u_primaryemail IS NULL
  UNION
  SELECT 'signups' AS table_name, COALESCE(CAST(seq AS VARCHAR), '') AS row_key, 'u_firstname' AS column_name FROM signups WHERE u_firstname IS NULL
  UNION
  SELECT 'signups' AS table_name, COALESCE(CAST(seq AS VARCHAR), '') AS row_key, 'u_lastname' AS column_name FROM signups WHERE u_lastname IS NULL
),
e AS (
  SELECT DISTINCT a.u_id, a.u_primaryemail, 'primary' AS source, b.u_id AS other_u_id
  FROM users a JOIN users b ON a.u_primaryemail = b.u_primaryemail AND a.u_id <> b.u_id
  UNION
  SELECT DISTINCT a.u_id, a.u_primaryemail, 'login', l.u_id
  FROM users a JOIN userlogin l ON l.u_email = a.u_primaryemail
  WHERE l.u_id IS NULL OR l.u_id <> a.u_id
),
counts AS (
  SELECT "check", COUNT(*) AS c FROM d GROUP BY 1
  UNION ALL SELECT "check", COUNT(*) FROM o GROUP BY 1
  UNION ALL SELECT 'required.' || table_name, COUNT(*) FROM m GROUP BY 1
  UNION ALL SELECT 'email_conflicts', COUNT(*) FROM e
),
names("check") AS (VALUES
  ('users.u_id'),
  ('budget.b_id'),
  ('category.cat_id'),
  ('colors.col_id'),
  ('colors.col_name'),
  ('colors.col_filename'),
  ('expense.ex_id'),
  ('userlogin.u_id,u_email'),
  ('budget.b_id,u_id'),
  ('userlogin.u_id'),
  ('budget.u_id'),
  ('expense.u_id'),
  ('users.col_id'),
  ('category.cat_superior_cat_id'),
  ('required.users'),
  ('required.userlogin'),
  ('required.colors'),
  ('required.budget'),
  ('required.category'),
  ('required.expense'),
  ('required.signups'),
  ('email_conflicts')
)
SELECT n."check", COALESCE(c.c, 0) AS violations FROM names n LEFT JOIN counts c ON c."check" = n."check"
