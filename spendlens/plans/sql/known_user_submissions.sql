-- Submissions marked by whether their user id text names an existing user.
WITH p AS (
  SELECT seq, CASE WHEN regexp_full_match(user_id, '[+-]?[0-9]+') THEN TRY_CAST(user_id AS BIGINT) END AS u_id
  FROM expense_submissions
)
SELECT p.seq, p.u_id, u.u_id IS NOT NULL AS known FROM p LEFT JOIN users u ON u.u_id = p.u_id
