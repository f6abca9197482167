-- Stretches in which a user entered expenses at most 30 minutes apart.
WITH ex AS (SELECT DISTINCT ex_id, u_id, addeddatetime, dateofpurchase FROM expense),
starts AS (
  SELECT *, CASE WHEN addeddatetime <= lag(addeddatetime) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS is_start
  FROM ex WINDOW w AS (PARTITION BY u_id ORDER BY addeddatetime, ex_id)
),
s AS (SELECT *, SUM(is_start) OVER (PARTITION BY u_id ORDER BY addeddatetime, ex_id) AS session FROM starts)
SELECT u_id, MIN(addeddatetime) AS session_start, MAX(addeddatetime) AS session_end, COUNT(*) AS entries,
       MIN(dateofpurchase) AS oldest_purchase
FROM s GROUP BY u_id, session
