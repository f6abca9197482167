-- Users whose primary email is another user's primary email or someone else's login.
SELECT DISTINCT a.u_id, a.u_primaryemail, 'primary' AS source, b.u_id AS other_u_id
FROM users a JOIN users b ON a.u_primaryemail = b.u_primaryemail AND a.u_id <> b.u_id
UNION
SELECT DISTINCT a.u_id, a.u_primaryemail, 'login', l.u_id
FROM users a JOIN userlogin l ON l.u_email = a.u_primaryemail
WHERE l.u_id IS NULL OR l.u_id <> a.u_id
