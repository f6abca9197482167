-- Every user id (NULL included) holding each of the signup batch's emails as a login.
WITH emails AS (SELECT DISTINCT u_primaryemail AS email FROM signups WHERE u_primaryemail IS NOT NULL)
SELECT DISTINCT e.email, l.u_id FROM emails e JOIN userlogin l ON l.u_email = e.email
