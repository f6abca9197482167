-- (table, row key, column) for every NULL in a column the ledger declares required.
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
