-- Display name, primary email and role of every user.
SELECT u_id, u_name, u_primaryemail, u_role FROM users
