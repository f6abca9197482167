-- Users whose primary email exactly equals one of the signup batch's emails.
WITH emails AS (SELECT DISTINCT u_primaryemail AS email FROM signups WHERE u_primaryemail IS NOT NULL)
SELECT e.email, u.u_id, u.u_role, date_trunc('second', u.registrationdate) AS registrationdate,
       u.u_firstname, u.u_lastname, u.col_id
FROM emails e JOIN users u ON u.u_primaryemail = e.email
