-- Users after theme changes: the latest request naming an existing theme wins.
WITH ok AS (SELECT * FROM theme_requests WHERE col_id IN (SELECT col_id FROM colors)),
latest AS (SELECT u_id, arg_max(col_id, seq) AS new_col FROM ok GROUP BY u_id)
SELECT u.u_id, u.u_role, u.registrationdate, u.u_primaryemail, u.u_firstname, u.u_lastname, u.u_name,
       COALESCE(l.new_col, u.col_id) AS col_id
FROM users u LEFT JOIN latest l ON l.u_id = u.u_id
