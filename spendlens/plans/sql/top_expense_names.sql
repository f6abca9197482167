-- Each user's five most frequent live purchase names (trimmed, lower-cased), ties by name.
WITH ex AS (SELECT DISTINCT ex_id, u_id, ex_name, price FROM expense WHERE NOT deleted),
n AS (
  SELECT u_id, lower(regexp_replace(ex_name, '^\s+|\s+$$', '', 'g')) AS name, price FROM ex
),
c AS (
  SELECT u_id, name, COUNT(*) AS n, CAST(SUM(price) AS DECIMAL(18,2)) AS total
  FROM n WHERE name <> '' GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY u_id ORDER BY n DESC, name) AS rank FROM c)
SELECT u_id, CAST(rank AS INTEGER) AS rank, name, n, total FROM r WHERE rank <= 5
