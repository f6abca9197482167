-- Rows whose foreign key names a missing parent row (NULL keys pass).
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
