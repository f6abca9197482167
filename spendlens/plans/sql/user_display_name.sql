-- The display name each signup will be stored with.
SELECT seq, u_firstname || ' ' || u_lastname AS u_name FROM signups
