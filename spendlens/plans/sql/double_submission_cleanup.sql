-- Live expenses entered at most 60 seconds after an equal one, with the first of their chain.
WITH ex AS (
  SELECT DISTINCT ex_id, u_id, ex_name, cat_id, dateofpurchase, price, addeddatetime FROM expense WHERE NOT deleted
),
s AS (
  SELECT *, COALESCE(addeddatetime <= lag(addeddatetime) OVER w + INTERVAL 60 SECOND, FALSE) AS again
  FROM ex WINDOW w AS (PARTITION BY u_id, ex_name, cat_id, dateofpurchase, price ORDER BY addeddatetime, ex_id)
),
c AS (
  SELECT *, SUM(CASE WHEN again THEN 0 ELSE 1 END) OVER w AS chain
  FROM s WINDOW w AS (PARTITION BY u_id, ex_name, cat_id, dateofpurchase, price ORDER BY addeddatetime, ex_id)
),
o AS (
  SELECT *, first_value(ex_id) OVER (PARTITION BY u_id, ex_name, cat_id, dateofpurchase, price, chain
                                     ORDER BY addeddatetime, ex_id) AS original_ex_id FROM c
)
SELECT ex_id, u_id, price, original_ex_id FROM o WHERE again
