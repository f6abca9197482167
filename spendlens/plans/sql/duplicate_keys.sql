-- Every primary or unique key value held by more than one row (NULL keys never conflict).
SELECT 'users.u_id' AS "check", CAST(u_id AS VARCHAR) AS key_value, COUNT(*) AS n FROM users WHERE u_id IS NOT NULL GROUP BY u_id HAVING COUNT(*) > 1
UNION ALL SELECT 'budget.b_id', CAST(b_id AS VARCHAR), COUNT(*) FROM budget WHERE b_id IS NOT NULL GROUP BY b_id HAVING COUNT(*) > 1
UNION ALL SELECT 'category.cat_id', CAST(cat_id AS VARCHAR), COUNT(*) FROM category WHERE cat_id IS NOT NULL GROUP BY cat_id HAVING COUNT(*) > 1
UNION ALL SELECT 'colors.col_id', CAST(col_id AS VARCHAR), COUNT(*) FROM colors WHERE col_id IS NOT NULL GROUP BY col_id HAVING COUNT(*) > 1
UNION ALL SELECT 'colors.col_name', col_name, COUNT(*) FROM colors WHERE col_name IS NOT NULL GROUP BY col_name HAVING COUNT(*) > 1
UNION ALL SELECT 'colors.col_filename', col_filename, COUNT(*) FROM colors WHERE col_filename IS NOT NULL GROUP BY col_filename HAVING COUNT(*) > 1
UNION ALL SELECT 'expense.ex_id', CAST(ex_id AS VARCHAR), COUNT(*) FROM expense WHERE ex_id IS NOT NULL GROUP BY ex_id HAVING COUNT(*) > 1
UNION ALL SELECT 'userlogin.u_id,u_email', CAST(u_id AS VARCHAR) || '|' || u_email, COUNT(*) FROM userlogin WHERE u_id IS NOT NULL AND u_email IS NOT NULL GROUP BY u_id, u_email HAVING COUNT(*) > 1
UNION ALL SELECT 'budget.b_id,u_id', CAST(b_id AS VARCHAR) || '|' || CAST(u_id AS VARCHAR), COUNT(*) FROM budget WHERE b_id IS NOT NULL AND u_id IS NOT NULL GROUP BY b_id, u_id HAVING COUNT(*) > 1
