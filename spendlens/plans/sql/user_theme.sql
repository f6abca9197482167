-- Each user's theme, or the default theme when none or an unknown one is set.
SELECT u.u_id, COALESCE(c.col_id, 0) AS col_id, COALESCE(c.col_name, 'default') AS col_name,
       COALESCE(c.col_filename, 'orange.css') AS col_filename
FROM users u LEFT JOIN colors c ON c.col_id = u.col_id
